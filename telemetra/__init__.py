"""Device-telemetry analytics on Spark.

Decode keyed JSON readings from a message topic, clean and archive them,
reduce them to per-device window statistics, report daily percentiles after
removing outliers, and audit the topic, the tables and the streaming jobs
that maintain them. Every operator is a DataFrame-to-DataFrame transform
built from Spark's own expressions, so Catalyst plans and distributes it.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session"]
