"""Runnable jobs of (spark, tables_dir) wiring operators to stored tables, their default parameters and reference SQL."""
