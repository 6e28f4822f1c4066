"""Runnable jobs: each reads a source folder and returns a DataFrame.

Every job takes ``(spark, source_dir)``; jobs that persist tables write them below
the shared work folder (``spark.checkpoint.dir``) unless a target folder is given.
"""
