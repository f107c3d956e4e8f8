"""Prepare a text corpus for language model training: extract, score, deduplicate and pack.

Operators that evaluate each text independently are column functions and return one value per row.
Operators that compare documents take a DataFrame with `doc_id` and `text`, ignore all other
columns, and identify documents as described in `corpus.deduplicate_by_doc_id`. Null text is always
treated as an empty string, and empty input produces an empty result.
"""
