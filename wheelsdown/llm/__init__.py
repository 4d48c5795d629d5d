"""Operators that turn web pages and documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator states
otherwise, words are delimited by ASCII whitespace, null text is treated as empty, IDs may be null
or duplicated, other columns are never read, and empty input produces empty output. Intermediate
tables are written to ``spark.checkpoint.dir`` so that completed work survives executor loss.
"""
