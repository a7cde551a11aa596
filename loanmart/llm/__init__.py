"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over a documents table
(``doc_id, text, lang, source, n_chars``); :mod:`loanmart.llm.queries` applies
them with production settings to a delivery folder.
"""
