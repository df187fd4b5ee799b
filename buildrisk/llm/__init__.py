"""Preparation of text, web pages and vectors as training data for language models.

Every operator takes and returns DataFrames; :mod:`buildrisk.llm.queries` applies each of
them, with production settings, to the tables of a data folder.
"""
