"""Operators for preparing text corpora: cleaning, deduplication, sharding,
search, tokenising, packing and archiving.

Each module holds one operator with its own interface, and a ``report``
function of ``(spark, root)`` that applies it to a whole table under ``root``
and returns one thin row per record.
"""
