"""placelens: Spark-native analytics over map places, reviews, a business directory and census data.

Layout:
  sources/    readers and writers (Parquet tables, landed JSON lines, census payloads, sinks)
  functions/  column expressions (addresses, hours, categories, text, time, JSON types)
  operators/  DataFrame -> DataFrame jobs (normalisation, analytics, profiling, features, models)
  plans/      named jobs that read a folder of tables and compose the operators
  streaming/  incremental loads with Structured Streaming
"""

__all__ = ["session"]
