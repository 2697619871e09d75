"""tidecast: gridded fisheries effort, catch and ocean-climate jobs on Spark.

The library turns cell-level fishing effort and catch into regional totals,
rebuilds the years before records began from smooth per-region trends,
spreads those totals back over fleets, summarises climate grids by region and
reconciles every stage. Every function takes and returns Spark DataFrames.

Layout:

* ``sources``    table readers with declared schemas, CSV file sets, writers
* ``functions``  column expressions (years from file names, NaN handling, labels)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      named jobs ``(spark, data_dir)`` that read the tables and run one task
* ``streaming``  incremental effort aggregation with Structured Streaming
"""

__version__ = "0.1.0"
