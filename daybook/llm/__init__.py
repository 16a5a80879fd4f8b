"""LLM training data preparation: filtering, deduplication, scoring, mixing and tokenization.

Each document is a row with an integer `doc_id` and a `text` column. Operators select only the
columns they need, so extra columns cannot collide with internal ones. Filters pass extra columns
through unchanged.
"""
