"""Structured Streaming jobs over the listening stream and the broker log.

Each job reads files as they land, keeps its progress in a checkpoint and
writes to Parquet, so a stopped job resumes where it left off. Jobs that
must replace rather than append (catalogue snapshots, quarantines keyed by
batch) use ``foreachBatch`` with outputs named by batch id, which makes a
replayed batch harmless.
"""
