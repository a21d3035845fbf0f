"""Prepare a text corpus for language-model training: filtering, deduplication, mixing, packing and sharding.

Operators take a DataFrame with ``doc_id``, ``text`` and, where relevant, ``source``. Additional columns may have
any name and are passed through, except that an output column overwrites an input column of the same name.
"""
