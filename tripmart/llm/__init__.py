"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to a
folder of tables. Documents have the columns ``doc_id`` and ``text`` and, where an operator says
so, ``source``; further columns are ignored or carried along unchanged.
"""
