"""End-to-end jobs. Each public ``(spark, folder)`` function reads the tables of ``folder``."""
