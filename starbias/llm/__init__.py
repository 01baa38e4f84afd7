"""Preparation of text corpora for language-model training.

One module per operator; ``queries`` applies each of them to a folder of tables. Nothing
outside this package imports it.
"""
