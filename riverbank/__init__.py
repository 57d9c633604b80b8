"""riverbank: stream analytics operators for PySpark.

Every operator is a plain function from DataFrame to DataFrame that works on
bounded tables and on streaming DataFrames alike. Sources and sinks are thin
builders over Spark's own readers and writers; jobs are a source, a transform
and a sink, with checkpointed restarts.
"""

__all__ = ["schemas", "functions", "operators", "sources", "sinks", "streaming", "plans"]
