"""Preparing text corpora for language-model training, written as Spark jobs.

Each module holds one operator with its own interface; ``jobs`` runs every
operator over a folder of tables. See the README section on corpus preparation.
"""
