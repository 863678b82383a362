"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general ``DataFrame -> DataFrame`` function
and a ready-to-run job ``(spark, data_dir) -> DataFrame`` over whole tables.
"""
