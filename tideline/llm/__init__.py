"""Operators that prepare text corpora for language-model training.

Each module is one operator with its own general interface and a function of
``(spark, base_dir)`` that applies it to a whole table.
"""
