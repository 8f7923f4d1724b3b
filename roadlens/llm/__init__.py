"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames:
``packing``, ``simhash``, ``quality``, ``winnowing``, ``neighbours``, ``urls``,
``byte_bpe``, ``pii``, ``language``, ``toxicity``, ``windows``, ``infilling`` and
``hard_negatives``.  ``queries`` applies them, with production settings, to the tables of a data folder.
"""
