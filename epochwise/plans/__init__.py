"""Whole jobs over the stored tables.

Each job is a function ``(spark, base_dir, ...) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result lazily.  Jobs that
also persist tables take an ``out_dir``; without one they only return the
result.
"""
