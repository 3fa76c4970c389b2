"""sensorkit: table and stream operators for keyed, timestamped sensor readings
and lines of text, built on Spark SQL and Structured Streaming."""

__version__ = "0.1.0"
