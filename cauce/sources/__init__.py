"""Readers and writers: input tables, raw CSV lines, recorded API pages and
versioned publishing of warehouse tables."""
