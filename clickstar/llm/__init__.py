"""Preparing text for language-model training: duplicates, leaks, tokens, toxicity, language.

Every module holds one operator.  An operator takes a table of documents
(``doc_id``, ``text`` and any further columns) and returns a DataFrame;
``queries`` holds the whole-table jobs built on them.
"""
