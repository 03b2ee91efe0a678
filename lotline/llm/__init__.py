"""Prepare text for language-model training: extract, filter, deduplicate, score and tokenize.

Documents are rows with an integer `doc_id` and a string `text`, both nullable. Duplicate rows are
allowed, and other columns may have any name: an operator overwrites only its output columns.
Nothing else in the library depends on this package.
"""
