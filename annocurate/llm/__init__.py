"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors,
and the query that applies it to the whole table. Nothing outside this
package imports it.
"""
