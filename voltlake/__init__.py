"""Electric-vehicle fleet telemetry analytics on Spark.

Readings land in a day-partitioned Parquet lake; nightly jobs build a star
schema, flag anomalous readings, score battery health, build daily features
and train a logistic anomaly classifier; Structured Streaming jobs decode
and flag broker messages as they arrive; quality checks and alert rules
watch the data, the runs and the message backlog.  Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
