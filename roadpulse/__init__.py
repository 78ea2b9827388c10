"""roadpulse: highway position-report analytics on Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions, windows, aggregations and Structured Streaming. Job functions
named ``*_job`` take ``(spark, tables_dir)`` and read the Parquet tables found
there.
"""

__version__ = "0.1.0"
