"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface
and, where a standard report over landed tables is useful, a job of
``(spark, base_dir)`` that applies it to the whole table.
"""
