"""ledgerline: Spark jobs for retail-bank, sales and application-log data.

The package is organised by what the code does:

- ``functions``  column expressions shared by every job (day keys, money sums, keyword tests)
- ``sources``    readers and writers: Parquet, CSV, text, JDBC databases and catalog tables
- ``operators``  DataFrame-in, DataFrame-out transforms (bank marts, sales reports, log counts,
                 sketches, models)
- ``plans``      end-to-end batch jobs that read tables, run the operators and publish results
- ``streaming``  incremental jobs on Structured Streaming: consume-once file loads and running
                 aggregates that survive restarts

No module creates or stops a SparkSession; every job takes the caller's session.
"""

__version__ = "0.1.0"
