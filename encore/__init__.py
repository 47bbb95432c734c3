"""encore: Spark-native preparation and analysis of music-listening data.

The package cleans the raw user, artist and song exports, checks their
quality and loads them, then turns listening events into sessions,
engagement features, charts, dimensions and streams. Every operator is a
DataFrame-to-DataFrame function built from Spark's own expressions, so
Catalyst plans it and the work runs on the cluster.

Layout:
    functions/  column expressions (text cleaning, lenient casts, buckets)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table, file, JDBC and broker-log readers and writers
    plans/      whole jobs: ingest pipelines, dimensions, reports
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
