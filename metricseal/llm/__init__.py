"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and one query
function of ``(spark, data_dir)`` that applies it to a whole table.
"""
