"""tidewatch: exchange-surveillance and telemetry analytics on Spark.

Jobs are plain DataFrame-to-DataFrame functions.  ``tidewatch.plans`` holds
the named jobs (each takes a SparkSession and the folder holding the landed
tables); ``tidewatch.sources`` decodes and writes tables,
``tidewatch.functions`` holds column expressions, ``tidewatch.operators``
holds reusable relational building blocks and ``tidewatch.streaming`` the
Structured Streaming entry points.
"""

__version__ = "0.1.0"
