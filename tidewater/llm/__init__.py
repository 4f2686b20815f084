"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and, where it
runs over a folder of tables, the report function ``(spark, base_dir)`` that
applies it to the whole table.
"""
