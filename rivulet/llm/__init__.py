"""Preparation of text corpora for language-model training.

Each module holds one operator with its general interface and a query that
applies it to a folder of tables (``documents``: doc_id, text, lang, source,
n_chars; ``benchmark``: item_id, text; ``labels``: doc_id, quality, toxic;
``pages``: page_id, url, html).
"""
