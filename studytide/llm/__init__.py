"""Operators that prepare text for language-model training: extract, filter, deduplicate, pack and shard.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Additional
columns, regardless of name, are omitted from reports and passed through unchanged by filters.
"""
