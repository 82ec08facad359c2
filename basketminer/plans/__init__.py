"""Whole jobs over the review tables, each a function of ``(spark, tables_dir)``."""
