"""Operators for preparing training corpora: filtering, de-duplication, scoring,
mixing, sharding and token storage over tables of documents, pages and vectors."""
