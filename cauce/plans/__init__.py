"""The water-services pipelines, dimensions, checks and reports, composed from
the generic operators with the rules in :mod:`cauce.plans.rules`."""
