"""Keep the price store current while vendor responses land.

Landed vendor files are read as a stream; each micro-batch is merged into
the price store per ticker by ``land_vendor_bars``: a newer request
replaces a ticker's series, further pieces of the stored request are added,
and an older request that lands late changes nothing.  Because the merge
only depends on request versions, the final store is the same for any split
into micro-batches and any arrival order, and a batch replayed after a
restart from the checkpoint is a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from walkforward import schemas
from walkforward.sources.price_store import land_vendor_bars


def vendor_bar_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None,
                      path_glob: str | None = None) -> DataFrame:
    """Landed vendor files under ``landing_path`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schemas.VENDOR_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(landing_path)


def start_bar_ingest(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from landed files into the price store.

    ``checkpoint_path`` records processed input and belongs in shared storage,
    as the store does.  With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running.
    """

    # A batch keeps its name when it is run again from the same checkpoint.
    origin = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_path).hex

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        land_vendor_bars(batch.sparkSession, batch, store_path, landing=f"{origin}-{batch_id}")

    stream = vendor_bar_stream(spark, landing_path, max_files_per_trigger, path_glob)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
