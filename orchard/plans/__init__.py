"""End-to-end jobs; each ``*_job`` function takes ``(spark, base_dir)`` and returns a DataFrame."""
