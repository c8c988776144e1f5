"""Find inputs that look wrong though they are well formed: revised downloads, back-filled snapshots, inadmissible reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward import params
from walkforward.functions.dates import market_date, parse_iso_date, parse_key_date
from walkforward.operators.prices import with_calendar_counts
from walkforward.sources.reports import field, stored_holdings

#: Reports are adopted only with every weight in these bounds.
REPORT_CAP, TOLERANCE = 0.2, 1e-8


def download_revisions(vendor_bars: DataFrame) -> DataFrame:
    """Dates added, lost and revised by each download of a ticker against the one before.

    Bars are matched by ticker, download and date, so a ticker that nearly
    every request repeats is spread over all partitions.
    """
    day = market_date(F.col("bar_ts"), params.MARKET_ZONE)
    usable = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("adj_close", "volume")]
    in_range = day.between(F.lit(params.PRICE_RANGE_START).cast("date"), F.lit(params.PRICE_RANGE_END).cast("date"))
    bars = (vendor_bars.where(usable[0] & usable[1] & in_range).groupBy("ticker", "request_id", day.alias("trade_date"))
            .agg(F.max_by("adj_close", "bar_ts").alias("price")))
    in_turn = Window.partitionBy("ticker").orderBy("landed_at", "request_id")
    downloads = (vendor_bars.groupBy("ticker", "request_id").agg(F.max("landed_at").alias("landed_at"))
                 .withColumn("previous_request_id", F.lag("request_id").over(in_turn)).where("previous_request_id is not null"))
    sizes = bars.groupBy("ticker", "request_id").agg(F.count("*").alias("dates"))
    earlier = bars.select("ticker", F.col("request_id").alias("previous_request_id"), "trade_date", F.col("price").alias("old_price"))
    ratio = F.when(F.col("old_price") != 0, F.col("price") / F.nullif("old_price", F.lit(0.0)))
    common = (downloads.join(bars, ["ticker", "request_id"]).join(earlier, ["ticker", "previous_request_id", "trade_date"])
              .groupBy("ticker", "request_id")
              .agg(F.count("*").alias("common"), F.min(ratio).alias("low_ratio"), F.max(ratio).alias("high_ratio")))
    before = sizes.select("ticker", F.col("request_id").alias("previous_request_id"), F.col("dates").alias("old_dates"))
    shared = F.coalesce("common", F.lit(0))
    return (downloads.join(sizes, ["ticker", "request_id"], "left").join(before, ["ticker", "previous_request_id"], "left")
            .join(common, ["ticker", "request_id"], "left")
            .select("ticker", "request_id", "previous_request_id",
                    (F.coalesce("dates", F.lit(0)) - shared).alias("added_dates"), (F.coalesce("old_dates", F.lit(0)) - shared).alias("lost_dates"),
                    shared.alias("common_dates"), "low_ratio", "high_ratio"))


def snapshot_plausibility(memberships: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each index snapshot: members not yet or no longer traded then, and whether they are the same as before."""
    rows = memberships.select("index_code", parse_key_date(F.col("snapshot_key")).alias("snapshot_date"), "ticker").where(
        "snapshot_date is not null").distinct()
    traded = bars.groupBy("ticker").agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
    in_turn = Window.partitionBy("index_code").orderBy("snapshot_date")
    dates = with_calendar_counts(rows.select("snapshot_date").distinct(), calendar, "snapshot_date", before_as="earlier")
    dates = dates.join(F.broadcast(calendar), F.col("obs_no") == F.col("earlier") + 1, "left").select(
        "snapshot_date", F.col("trade_date").alias("next_trading_date"))
    snapshots = rows.join(dates, "snapshot_date").join(traded, "ticker", "left").groupBy("index_code", "snapshot_date").agg(
        F.count("ticker").alias("members"), F.count_if(F.col("first_date") > F.col("next_trading_date")).alias("not_yet_traded"),
        F.count_if(F.col("last_date") < F.col("snapshot_date")).alias("no_longer_traded"), F.sort_array(F.collect_set("ticker")).alias("tickers"))
    return snapshots.withColumn("same_as_previous", F.col("tickers") == F.lag("tickers").over(in_turn)).drop("tickers")


def report_acceptance_violations(report_rows: DataFrame) -> DataFrame:
    """Each condition for adopting a stored report that it fails; ``report_rows`` as ``sources.reports.reports`` gives them."""
    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get("doc", path, "variant")), F.lit("VOID"))

    trained = parse_iso_date(field("$.conditions.training_window.end", "string"))
    evaluated = parse_iso_date(field("$.conditions.evaluation_window.start", "string"))
    metrics = "$.portfolio.risk_metrics"
    observations = kind(f"{metrics}.evaluation_observations").isin("BIGINT", "INT", "SMALLINT", "TINYINT") & (
        field(f"{metrics}.evaluation_observations", "bigint") >= 1)
    method = (kind(f"{metrics}.annual_return_method") == "STRING") & (field(f"{metrics}.annual_return_method", "string") != "")
    conditions = {"training_not_before_evaluation": trained < evaluated, "observations_missing": observations, "method_missing": method}
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(met, F.lit(False)), F.lit(name)) for name, met in conditions.items()]))
    whole = report_rows.select("run_name", "year", F.explode(failed).alias("violation"), F.lit(None).cast("string").alias("ticker"))
    outside = ~F.col("weight").between(-TOLERANCE, REPORT_CAP + TOLERANCE)
    weights = stored_holdings(report_rows).where(outside).select("run_name", "year", F.lit("weight_out_of_bounds").alias("violation"), "ticker")
    return whole.unionByName(weights.distinct())
