"""Preparing text corpora for language-model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text``. :mod:`floodsift.llm.documents` describes how
irregular rows are handled, and :mod:`floodsift.llm.jobs` applies each operator to a data directory.
"""
