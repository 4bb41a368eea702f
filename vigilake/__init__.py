"""Public-health surveillance and drug-safety tables on Apache Spark, from RAW to dashboards."""

__version__ = "0.1.0"
