"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies them to
the tables of a folder. Nothing else in the library imports this subpackage.
"""
