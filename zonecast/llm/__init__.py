"""Operators that prepare large text corpora for language-model training.

They work on tables of documents, web pages, embeddings and conversations:
archives, text extraction, near-duplicate detection, language identification,
licence scans, source mixing and sequence packing.  Named queries over a
folder of Parquet tables are in ``zonecast.llm.queries``.
"""
