"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, packing and token files.

Operators take and return DataFrames.  ``jobs`` applies each to the tables of a folder.
"""
