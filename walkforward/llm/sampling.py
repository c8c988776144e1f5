"""Choose about a given number of rows by hash."""

from __future__ import annotations

from pyspark.sql import Column


def chosen_by_hash(hashes: Column, most: int, among: int) -> Column:
    """Whether a 64-bit hash is among the lowest, so that about ``most`` of ``among`` different ones are; all if there are fewer."""
    return hashes <= (2**64 * most // max(among, most)) - 2**63 - 1
