"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries.py`` applies
them to the landed tables with production settings.
"""
