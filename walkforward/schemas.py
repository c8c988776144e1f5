"""Declared schemas of the input tables and the price store.

Inputs are always read with these schemas so that a malformed file fails
loudly instead of silently changing types.
"""

from pyspark.sql import types as T

VENDOR_BARS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

MEMBERSHIPS = T.StructType(
    [
        T.StructField("index_code", T.StringType()),
        T.StructField("snapshot_key", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("member_ord", T.IntegerType()),
    ]
)

MEMBERSHIP_EVIDENCE = T.StructType(
    [
        T.StructField("index_code", T.StringType()),
        T.StructField("dataset_status", T.StringType()),
        T.StructField("snapshot_key", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("retrieved_at", T.StringType()),
        T.StructField("file_sha256", T.StringType()),
        T.StructField("verified_by", T.StringType()),
    ]
)

TICKER_NAMES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

PERIODS = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("eval_start", T.DateType()),
        T.StructField("eval_end", T.DateType()),
        T.StructField("max_weight", T.DoubleType()),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("min_obs", T.IntegerType()),
    ]
)

ALLOCATIONS = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

REPORT_FILES = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "vendor_bars": VENDOR_BARS,
    "memberships": MEMBERSHIPS,
    "membership_evidence": MEMBERSHIP_EVIDENCE,
    "audited_memberships": MEMBERSHIPS,
    "audited_evidence": MEMBERSHIP_EVIDENCE,
    "ticker_names": TICKER_NAMES,
    "periods": PERIODS,
    "allocations": ALLOCATIONS,
    "report_files": REPORT_FILES,
}

# Rows of the price store.  Besides the bar itself every row carries the
# version (landed_at, request_id) of the vendor request it came from, and
# each ticker partition holds one marker row with a NULL trade_date, so that
# a ticker whose latest request had no usable bar still records that version.
PRICE_STORE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
)
