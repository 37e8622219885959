"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, mix, shard and archive.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise,
an operator treats null text as empty, returns a result for every input row, returns an empty result for empty input,
and ignores other columns. Any columns it adds overwrite input columns of the same name.
"""
