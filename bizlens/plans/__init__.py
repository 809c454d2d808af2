"""Runnable jobs: each reads a table folder and applies the operators.

``reports`` holds the standard report set, one function per report taking
``(spark, base_dir)``; the other modules hold jobs that write tables.
"""
