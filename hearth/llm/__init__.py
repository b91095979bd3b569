"""Preparing text for language-model training, on whole corpora.

Operators take and return DataFrames; ``hearth.llm.jobs`` applies them to
the tables of a data folder.
"""
