"""End-to-end queries and jobs; each takes ``(spark, base_dir)``."""
