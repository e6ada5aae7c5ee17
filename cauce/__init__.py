"""cauce: a PySpark engine that turns messy provider registries and water-quality
deliveries into a validated dimensional warehouse.

Layout:
  functions/  column expressions (text folding, dates, numbers, quantiles)
  operators/  generic DataFrame -> DataFrame operators (dedupe, imputation,
              upserts, checks, profiling, graph components)
  sources/    readers and writers (raw CSV lines, recorded API pages, tables,
              versioned publishing)
  plans/      the water-services pipelines and reports built from the operators
  streaming/  Structured Streaming jobs over arriving measurements
  jobs.py     one function per job, taking (spark, folder) where folder holds
              the input tables as <name>.parquet
"""

__version__ = "0.1.0"
