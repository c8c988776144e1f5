"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to clash with no column of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
