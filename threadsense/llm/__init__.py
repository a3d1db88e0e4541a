"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over any table with an id and a text, vector,
url or page column; ``queries`` applies them to the tables of a corpus folder.
"""
