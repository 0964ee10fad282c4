"""Composed jobs: each public job is a function of ``(spark, root)`` returning a DataFrame."""
