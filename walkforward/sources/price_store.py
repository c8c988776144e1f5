"""Land vendor downloads into the price store.

A vendor request repeats a ticker's whole history; a later request replaces
the ticker's series even where it lacks bars.  For every ticker the store
keeps only the rows of its latest request (greatest ``landed_at``, then
greatest ``request_id``), without rows missing the adjusted close or the
volume, with trade dates in the market zone inside the landing range and
exact repeats once.  Every other vendor row is quarantined with one reason.

Scale: the latest version per ticker is a partial (map-side) aggregate, so a
ticker re-sent by almost every request never piles up in one task.  Rows are
matched to it on (ticker, landed_at, request_id), which spreads a hot
ticker's older requests over all partitions; what remains per ticker is one
request, bounded by the number of trading dates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkforward import params, schemas
from walkforward.functions.dates import market_date
from walkforward.session import cut_lineage
from walkforward.sources import versions

REJECT_SUPERSEDED = "superseded_request"
REJECT_OUT_OF_RANGE = "out_of_range"
REJECT_MISSING_ADJ_CLOSE = "missing_adj_close"
REJECT_MISSING_VOLUME = "missing_volume"
REJECT_REPEATED = "repeated_row"

VERSION = ["landed_at", "request_id"]

#: Buckets of a new store, by hash of the ticker.
BUCKETS = 64


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def latest_versions(vendor_bars: DataFrame, first: bool = False) -> DataFrame:
    """(ticker, landed_at, request_id) of each ticker's latest request, or of its first one.

    The rows are reduced to distinct requests first, which hashes them instead
    of sorting them all for the maximum of a struct.
    """
    pick = F.min if first else F.max
    latest = vendor_bars.select("ticker", *VERSION).distinct().groupBy("ticker").agg(pick(F.struct(*VERSION)).alias("v"))
    return latest.select("ticker", "v.landed_at", "v.request_id")


def classify_vendor_rows(
    vendor_bars: DataFrame,
    market_zone: str = params.MARKET_ZONE,
    range_start: str = params.PRICE_RANGE_START,
    range_end: str = params.PRICE_RANGE_END,
) -> DataFrame:
    """Every vendor row with its trade_date and the reason it is dropped.

    ``reason`` is NULL for rows the store keeps (before removing repeats).
    Reasons are checked in order: superseded request, trade date out of
    range, missing adjusted close, missing volume.
    """
    latest = latest_versions(vendor_bars).withColumn("is_latest", F.lit(True))
    tagged = vendor_bars.join(latest, ["ticker", *VERSION], "left")
    return _with_reason(tagged, F.col("is_latest").isNotNull(), market_zone, range_start, range_end).drop("is_latest")


def _with_reason(vendor_bars: DataFrame, is_latest: Column, market_zone: str, range_start: str, range_end: str) -> DataFrame:
    trade_date = market_date(F.col("bar_ts"), market_zone)
    first, last, at = F.lit(range_start).cast("date"), F.lit(range_end).cast("date"), F.col("bar_ts").cast("timestamp_ntz")
    # No zone is a day away from UTC, so only bars near the ends need their market date, which is costly, for this.
    in_range = ((at >= F.date_add(first, 1)) & (at < last)) | ((trade_date >= first) & (trade_date <= last))
    reason = (
        F.when(~is_latest, F.lit(REJECT_SUPERSEDED))
        .when(~in_range, F.lit(REJECT_OUT_OF_RANGE))
        .when(_missing(F.col("adj_close")), F.lit(REJECT_MISSING_ADJ_CLOSE))
        .when(_missing(F.col("volume")), F.lit(REJECT_MISSING_VOLUME))
    )
    return vendor_bars.withColumn("trade_date", trade_date).withColumn("reason", reason)


def _kept_groups(classified: DataFrame) -> DataFrame:
    """Kept rows grouped by their copy key, with the number of copies."""
    return (
        classified.where(F.col("reason").isNull())
        .groupBy("ticker", "request_id", "bar_ts")
        .agg(
            F.first("landed_at").alias("landed_at"),
            F.first("trade_date").alias("trade_date"),
            F.first("adj_close").alias("adj_close"),
            F.first("volume").alias("volume"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def versioned_bars(classified: DataFrame) -> DataFrame:
    """Store rows with their request version: one per (ticker, trade_date)."""
    kept = _kept_groups(classified)
    return kept.select(
        "ticker",
        "trade_date",
        F.col("adj_close").alias("close"),
        "volume",
        "landed_at",
        "request_id",
    )


def normalize_bars(
    vendor_bars: DataFrame,
    market_zone: str = params.MARKET_ZONE,
    range_start: str = params.PRICE_RANGE_START,
    range_end: str = params.PRICE_RANGE_END,
    tickers: DataFrame | None = None,
    first: bool = False,
) -> DataFrame:
    """The price store as a DataFrame: ticker, trade_date, close, volume.

    With ``tickers`` (a frame with a ``ticker`` column) only those are landed.
    With ``first`` each ticker has the series of its first request, as it was
    known before any later download restated it.
    """
    if tickers is not None:
        vendor_bars = vendor_bars.join(tickers.select("ticker"), "ticker", "left_semi")
    # Superseded rows need no reason here, so they are filtered out before anything is grouped.  The requests are
    # written first: with their size known, a small table of them goes to the rows, which then need no shuffle to meet it.
    latest = cut_lineage(latest_versions(vendor_bars, first))
    current = vendor_bars.join(latest, ["ticker", *VERSION], "left_semi")
    classified = _with_reason(current, F.lit(True), market_zone, range_start, range_end)
    return versioned_bars(classified).select("ticker", "trade_date", "close", "volume")


def ingest_rejects(
    vendor_bars: DataFrame,
    market_zone: str = params.MARKET_ZONE,
    range_start: str = params.PRICE_RANGE_START,
    range_end: str = params.PRICE_RANGE_END,
) -> DataFrame:
    """One row per vendor row the ingest does not keep, with its reason.

    Kept rows plus rejected rows equal the input row count: of a group of
    exact copies that is kept, every copy but one is a ``repeated_row``.
    """
    classified = classify_vendor_rows(vendor_bars, market_zone, range_start, range_end)
    cols = ["request_id", "ticker", "bar_ts", "adj_close", "volume"]
    dropped = classified.where(F.col("reason").isNotNull()).select(*cols, "reason")
    repeats = (
        _kept_groups(classified)
        .where(F.col("copies") > 1)
        .select(*cols, F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("copy_no"))
        .select(*cols, F.lit(REJECT_REPEATED).alias("reason"))
    )
    return dropped.unionByName(repeats)


def _with_markers(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Store rows plus one version marker row (NULL trade_date) per ticker."""
    markers = versions.select(
        "ticker",
        F.lit(None).cast("date").alias("trade_date"),
        F.lit(None).cast("double").alias("close"),
        F.lit(None).cast("double").alias("volume"),
        "landed_at",
        "request_id",
    )
    return bars.select(*schemas.PRICE_STORE.fieldNames()).unionByName(markers)


def read_store_rows(spark: SparkSession, store_path: str) -> DataFrame:
    """All store rows, version markers included."""
    return versions.read_buckets(spark, store_path, versions.current_version(spark, store_path, BUCKETS), schemas.PRICE_STORE)


class MissingTickersError(LookupError):
    """Requested tickers have no series in the price store."""


def read_price_store(spark: SparkSession, store_path: str, tickers: DataFrame | None = None,
                     missing_path: str | None = None) -> DataFrame:
    """The stored bars: ticker, trade_date, close, volume.

    With ``tickers`` (a frame with a ``ticker`` column) only those series are
    read, from the buckets that hold them.  Requested tickers without a stored
    bar are left out; with ``missing_path`` all of them are written there and,
    if there are any, the read fails with an error that names the place.
    """
    version = versions.current_version(spark, store_path, BUCKETS)
    wanted = tickers and tickers.select("ticker").distinct()
    rows = versions.read_buckets(spark, store_path, version, schemas.PRICE_STORE, wanted and _buckets(wanted, version))
    bars = rows.where(F.col("trade_date").isNotNull()).select("ticker", "trade_date", "close", "volume")
    if not wanted:
        return bars
    if missing_path:
        wanted.join(bars.select("ticker").distinct(), "ticker", "left_anti").write.mode("overwrite").parquet(missing_path)
        if count := spark.read.schema("ticker string").parquet(missing_path).count():
            raise MissingTickersError(f"{count} requested ticker(s) have no stored prices, listed in {missing_path}")
    return bars.join(wanted, "ticker", "left_semi")


def _buckets(rows: DataFrame, version: versions.Version) -> set[int]:
    """The buckets that the rows' tickers belong to: at most as many as the store has."""
    return {r[0] for r in rows.select(versions.bucket_of("ticker", version)).distinct().collect()}


def _merged(vendor_rows: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New content of the buckets that a landing touches, and the rows that it drops.

    ``stored`` holds the store's rows of these buckets.  A row is dropped
    when its request is not the ticker's latest of all landings so far, when
    it is unusable, or when its bar is stored already; bars that were stored
    under an older request are dropped now.
    """
    batch_versions = latest_versions(vendor_rows)
    stored_versions = stored.where(F.col("trade_date").isNull()).select("ticker", F.struct(*VERSION).alias("stored_v"))
    decided = (
        batch_versions.withColumn("batch_v", F.struct(*VERSION))
        .join(stored_versions, "ticker", "left")
        .where(F.col("stored_v").isNull() | (F.col("batch_v") >= F.col("stored_v")))
        .select("ticker", *VERSION)
    )
    late = F.when(F.col("won").isNull(), F.lit(REJECT_SUPERSEDED)).otherwise(F.col("reason"))
    classified = classify_vendor_rows(vendor_rows).join(
        decided.select("ticker", F.lit(True).alias("won")), "ticker", "left").withColumn("reason", late).drop("won")
    bars = stored.where(F.col("trade_date").isNotNull())
    # Rows already stored under the winning version stay beside the new ones.
    carried = bars.join(decided, ["ticker", *VERSION], "left_semi")
    content = (
        carried.unionByName(versioned_bars(classified))
        .groupBy("ticker", "trade_date")
        .agg(*[F.first(c).alias(c) for c in ["close", "volume", *VERSION]])
    )

    columns = ["request_id", "ticker", "bar_ts", "adj_close", "volume", "reason"]
    dropped = classified.where(F.col("reason").isNotNull()).select(columns)
    known = carried.select("ticker", "trade_date", F.lit(1).alias("stored_copies"))
    copies = _kept_groups(classified).join(known, ["ticker", "trade_date"], "left").withColumn(
        "extra", F.col("copies") - 1 + F.coalesce("stored_copies", F.lit(0)))
    repeats = copies.where("extra > 0").withColumn("reason", F.lit(REJECT_REPEATED)).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("extra")))).select(columns)
    # A stored bar's vendor timestamp was midnight of its trade date.
    replaced = bars.join(decided.select("ticker"), "ticker", "left_semi").join(decided, ["ticker", *VERSION], "left_anti").select(
        "request_id", "ticker", F.col("trade_date").cast("timestamp_ntz").alias("bar_ts"), F.col("close").alias("adj_close"), "volume",
        F.lit(REJECT_SUPERSEDED).alias("reason"))
    unchanged = stored.join(decided.select("ticker"), "ticker", "left_anti")
    return _with_markers(content, decided).unionByName(unchanged), dropped.unionByName(repeats).unionByName(replaced)


def land_vendor_bars(spark: SparkSession, vendor_rows: DataFrame, store_path: str, rejects_path: str | None = None,
                     landing: str | None = None, buckets: int = BUCKETS) -> None:
    """Merge newly landed vendor rows into the store, ticker by ticker.

    For each ticker in ``vendor_rows`` its latest request there is compared
    with the version in the store: a newer one replaces the ticker's series,
    the same one adds its rows (a request may land in pieces), an older one
    changes nothing.  Other tickers stay as they are.  With ``rejects_path``
    every dropped row is written to ``<rejects_path>/landing=<landing>``, so
    that stored and rejected rows add up to all rows landed, in any split and
    order.

    The store changes in one step at the end (``walkforward.sources.versions``).
    A landing that stopped before has changed nothing and is run again under
    the same name ``landing``; one that has ended is not repeated.  A new
    store gets ``buckets`` buckets, which are the number of files that a full
    landing writes; choose it so that a bucket holds a gigabyte or less.
    """
    name = landing or uuid.uuid4().hex
    version = versions.current_version(spark, store_path, buckets)
    if name in version.changes:
        return
    touched = _buckets(vendor_rows, version)
    content, dropped = _merged(vendor_rows, versions.read_buckets(spark, store_path, version, schemas.PRICE_STORE, touched))
    following = versions.write_buckets(spark, store_path, version, content, "ticker", touched, name)
    if rejects_path:
        dropped.write.mode("overwrite").parquet(f"{rejects_path}/landing={name}")
    versions.publish(spark, store_path, following)


def land_requested_bars(spark: SparkSession, vendor_rows: DataFrame, tickers: DataFrame, store_path: str, missing_path: str) -> DataFrame:
    """Land the bars of ``tickers`` alone, write those without any stored bar to ``missing_path``, and return the stored bars of the rest.

    The requested tickers are settled before any price is read.  Stored bars of
    other tickers stay as they are.
    """
    wanted = cut_lineage(tickers.select("ticker").distinct())
    land_vendor_bars(spark, vendor_rows.join(wanted, "ticker", "left_semi"), store_path)
    bars = read_price_store(spark, store_path, wanted)
    wanted.join(bars.select("ticker").distinct(), "ticker", "left_anti").write.mode("overwrite").parquet(missing_path)
    return bars


# DuckDB statement of the store rows over a ``vendor_bars`` view, used as an
# independent check of the ingest: each ticker's latest request, complete
# bars, Asia/Tokyo trade dates in the landing range, exact copies once.
PRICE_STORE_CTE = """
versions AS (
  SELECT ticker, landed_at, request_id,
         row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, request_id DESC) AS rn
  FROM (SELECT DISTINCT ticker, landed_at, request_id FROM vendor_bars) d
),
tagged AS (
  SELECT v.request_id, v.ticker, v.bar_ts, v.adj_close, v.volume,
         CAST(timezone('Asia/Tokyo', timezone('UTC', v.bar_ts)) AS DATE) AS trade_date,
         CASE
           WHEN l.rn IS NULL THEN 'superseded_request'
           WHEN CAST(timezone('Asia/Tokyo', timezone('UTC', v.bar_ts)) AS DATE)
                NOT BETWEEN DATE '2009-01-01' AND DATE '2023-12-31' THEN 'out_of_range'
           WHEN v.adj_close IS NULL OR lower(CAST(v.adj_close AS VARCHAR)) LIKE '%nan%' THEN 'missing_adj_close'
           WHEN v.volume IS NULL OR lower(CAST(v.volume AS VARCHAR)) LIKE '%nan%' THEN 'missing_volume'
         END AS reason
  FROM vendor_bars v
  LEFT JOIN versions l
    ON v.ticker = l.ticker AND v.landed_at = l.landed_at AND v.request_id = l.request_id AND l.rn = 1
),
store AS (
  SELECT DISTINCT ticker, request_id, bar_ts, trade_date, adj_close AS close, volume
  FROM tagged WHERE reason IS NULL
)"""

INGEST_VENDOR_BARS_SQL = "WITH" + PRICE_STORE_CTE + """
SELECT ticker, trade_date, close, volume FROM store"""

INGEST_REJECTS_SQL = "WITH" + PRICE_STORE_CTE + """,
copies AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, request_id, bar_ts) AS copy_no
  FROM tagged WHERE reason IS NULL
)
SELECT request_id, ticker, bar_ts, adj_close, volume, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, ticker, bar_ts, adj_close, volume, 'repeated_row' FROM copies WHERE copy_no > 1"""
