"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; each takes and returns DataFrames. The functions that
take ``(spark, tables_dir)`` run an operator over a whole table and report a
digest of its result per row.
"""
