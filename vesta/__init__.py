"""vesta: FAQ retrieval, personalized PageRank and packet-stream assembly on Spark.

Every operator takes and returns DataFrames (or Columns); the caller owns the
SparkSession. Jobs that read whole tables from a folder live in ``vesta.plans``;
streaming jobs live in ``vesta.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
