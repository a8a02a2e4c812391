"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame and returns one; each also has a job that takes
``(spark, base_dir)`` and applies it to the whole table it is meant for.
"""
