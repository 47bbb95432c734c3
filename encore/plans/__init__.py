"""Whole jobs. Functions named after a job take ``(spark, data_dir)``, read
the landed tables under ``data_dir`` and return the job's result."""
