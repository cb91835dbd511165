"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface;
:mod:`tarmac.llm.jobs` applies them to the stored tables of a data folder.
"""
