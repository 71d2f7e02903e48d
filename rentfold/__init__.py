"""Monthly reporting for a property portfolio on Apache Spark, from raw extracts to a verified mart."""

__version__ = "0.1.0"
