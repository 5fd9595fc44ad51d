"""Preparation of large text corpora for training language models.

One module per operator, each a function from DataFrames to DataFrames:
quality rules, URL filters, language identification, near-duplicate
documents, sharding, sequence packing, benchmark decontamination, toxicity
scoring, personal data and near-duplicate lines.  ``jobs`` applies each one
with production settings to the tables of a data folder.
"""
