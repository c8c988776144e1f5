"""Contiguous shards of nearly equal size from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from walkforward.session import cut_lineage


def byte_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", size: Column | None = None,
                keep: dict[str, Column] | None = None) -> DataFrame:
    """Every document's shard and place when the table is cut by size, in order of id.

    ``size`` is a document's size in whole units (default: UTF-8 bytes of
    ``text`` plus one); ``keep`` names further columns to return.  The table is
    sorted by id over many partitions, each adds up its own sizes, and the
    partitions' totals give the offset of each in the whole.  The shard is the
    one of ``shards`` equal lengths in which the document's middle lies, so a
    shard misses its target by less than one document on either side.

    Returns id, size, the kept columns, shard (from 0) and slot (the place in
    the shard, from 0 without gaps).  A missing text has size 1; rows without
    an id come first; repeated rows take places next to each other.  An empty
    table gives an empty result, and a table smaller than ``shards``
    documents leaves some shards empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1 if size is None else size
    rows = docs.select(F.col(id_col), size.cast("long").alias("size"), *[c.alias(n) for n, c in (keep or {}).items()])
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # The size breaks ties, and the random part splits an id that very many rows share.
    ordered = (rows.withColumn("_tie", F.rand(7)).repartitionByRange(int(parts), id_col, "size", "_tie")
               .sortWithinPartitions(id_col, "size", "_tie").drop("_tie"))
    schema = StructType([*ordered.schema, *(StructField(c, LongType()) for c in ("_part", "_row", "_start"))])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, row, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ends = start + batch["size"].cumsum()
            yield batch.assign(_part=part, _row=range(row, row + len(batch)), _start=ends - batch["size"])
            row, start = row + len(batch), int(ends.iloc[-1]) if len(batch) else start

    summed = cut_lineage(ordered.mapInPandas(add_up, schema))
    # One row for each partition: bounded by the number of shuffle partitions.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = summed.groupBy("_part").agg(F.count("*").alias("_n"), F.sum("size").alias("_size"))
    offsets = totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
                            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size_before"),
                            F.sum("_size").over(Window.partitionBy()).alias("_total"))
    middle = F.col("_size_before") + F.col("_start") + F.col("size") / 2
    cut = summed.join(F.broadcast(offsets), "_part").select(
        *rows.columns, (F.col("_rows_before") + F.col("_row")).alias("_row"),
        F.coalesce(F.least(F.floor(middle * shards / F.nullif("_total", F.lit(0))), F.lit(shards - 1)), F.lit(0))
        .cast("int").alias("shard"))
    # One row for each shard.
    firsts = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(firsts), "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
