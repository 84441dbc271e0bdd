"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its general interface, and one job that applies
it to a whole table of a data folder.
"""
