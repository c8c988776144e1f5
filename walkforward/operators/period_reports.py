"""Yearly report documents of walk-forward results, and their writer.

One nested document per period: period bounds, training and evaluation
windows, risk metrics, allocation summaries (counts, top-3/top-10 weight,
top holdings, smallest active weights, weight buckets with their heaviest
members, weights by ticker) and the ticker-sorted universe, with the
period's status and data-quality record.  Allocation sums are taken on
unrounded weights; the finished document is then rounded to six places.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkforward import params
from walkforward.functions.dates import iso_text
from walkforward.functions.formatting import percent_text, ratio_text
from walkforward.operators import allocations
from walkforward.operators.strategies import strategy_summary
from walkforward.session import cut_lineage

REPORT_PLACES = 6


def _round_value(c: Column, dtype: T.DataType, places: int) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.round(c, places)
    if isinstance(dtype, T.StructType):
        fields = [_round_value(c.getField(f.name), f.dataType, places).alias(f.name) for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _round_value(x, dtype.elementType, places))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: _round_value(v, dtype.valueType, places))
    return c


def rounded(df: DataFrame, places: int = REPORT_PLACES) -> DataFrame:
    """Round every floating-point value of ``df`` to ``places``, at any nesting depth.

    Uses Spark's half-up ``round``; structure, NULLs and other types are kept.
    """
    return df.select(*[_round_value(F.col(f.name), f.dataType, places).alias(f.name) for f in df.schema.fields])


def _window(start: str, end: str) -> Column:
    return F.struct(iso_text(F.col(start)).alias("start"), iso_text(F.col(end)).alias("end"))


def period_reports(job, result: DataFrame | None = None) -> DataFrame:
    """One report document per period of a ``WalkForward`` job (columns period_id, report).

    ``result`` may pass the job's per-period results when already computed.
    """
    result = job.result() if result is None else result
    fitted = result.where(F.col("weights").isNotNull()).select("period_id", F.inline("weights"))
    entries = fitted.select("period_id", "ticker", "name", "weight")
    summary = allocations.allocation_summary(entries)
    top = allocations.top_holdings(entries).groupBy("period_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ticker", "name", "weight"))).alias("top_holdings")
    )
    smallest = allocations.smallest_active(entries).groupBy("period_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "ticker", "name", "weight"))).alias("smallest")
    )
    samples = allocations.bucket_samples(entries).groupBy("period_id", "label").agg(
        F.array_sort(F.collect_list(F.struct("position", "ticker", "name", "weight"))).alias("sample")
    )
    bucket_rank = F.create_map(
        *[x for i, (label, _, _) in enumerate(params.WEIGHT_BUCKETS) for x in (F.lit(label), F.lit(i))]
    )
    buckets = (
        allocations.weight_buckets(entries)
        .join(samples, ["period_id", "label"], "left")
        .groupBy("period_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        bucket_rank[F.col("label")].alias("order"),
                        "label",
                        F.col("bucket_count").alias("count"),
                        "weight_share",
                        F.transform(F.coalesce("sample", F.array()), lambda s: F.struct(
                            s["ticker"].alias("ticker"), s["name"].alias("name"), s["weight"].alias("weight"))
                        ).alias("sample"),
                    )
                )
            ).alias("buckets")
        )
    )
    by_ticker = entries.groupBy("period_id").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("ticker", F.struct("name", "weight"))))
        ).alias("by_ticker")
    )
    # A member's name is its snapshot's, even if empty, else the name table's, else empty.
    fallback = job.ticker_names.select("ticker", F.col("name").alias("other_name"))
    named = job.priced.join(fallback, "ticker", "left").select(
        "period_id", "ticker", F.coalesce("name", "other_name", F.lit("")).alias("name"))
    members = named.groupBy("period_id").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.array_sort(F.collect_list(F.struct("ticker", "name"))).alias("members"),
    )
    quality = job.data_quality().select(
        F.col("period_id").alias("dq_period_id"),
        "requested_assets",
        F.col("eligible_assets").alias("dq_eligible_assets"),
        "excluded_assets",
        "lookback_unit",
        "lookback_observations",
        "complete_training_observations",
    )
    verified = job.verdicts.where("verified").select("index_code", F.lit(True).alias("index_verified"))
    periods = job.periods.join(verified, "index_code", "left").select("period_id", "eval_start", "eval_end", "index_verified")
    j = (
        result.join(periods, "period_id")
        .join(summary, "period_id", "left")
        .join(top, "period_id", "left")
        .join(smallest, "period_id", "left")
        .join(buckets, "period_id", "left")
        .join(by_ticker, "period_id", "left")
        .join(members, "period_id", "left")
        .join(quality, F.col("period_id") == F.col("dq_period_id"), "left")
    )
    report = F.struct(
        F.year("eval_start").alias("year"),
        F.col("status"),
        _window("eval_start", "eval_end").alias("period"),
        F.struct(
            _window("training_start", "training_end").alias("training_window"),
            _window("evaluation_start", "evaluation_end").alias("evaluation_window"),
        ).alias("conditions"),
        F.struct(
            F.struct(
                "annual_return",
                F.when(F.col("annual_return").isNotNull(), F.lit("arithmetic_daily_mean_x_252")).alias(
                    "annual_return_method"
                ),
                "volatility",
                "sharpe_ratio",
                "max_drawdown",
                "evaluation_observations",
            ).alias("risk_metrics"),
            F.struct(
                F.struct(
                    "total_constituents",
                    "invested_constituents",
                    "zero_weight_constituents",
                    "top3_weight",
                    "top10_weight",
                ).alias("summary"),
                F.col("top_holdings"),
                F.transform("smallest", lambda s: F.struct(
                    s["ticker"].alias("ticker"), s["name"].alias("name"), s["weight"].alias("weight"))
                ).alias("smallest_active_weights"),
                F.transform("buckets", lambda b: b.dropFields("order")).alias("weight_buckets"),
                F.col("by_ticker"),
            ).alias("allocations"),
        ).alias("portfolio"),
        F.struct(F.col("member_count").alias("count"), F.col("members")).alias("universe"),
        F.struct(
            "requested_assets",
            F.col("dq_eligible_assets").alias("eligible_assets"),
            "excluded_assets",
            "lookback_unit",
            "lookback_observations",
            "complete_training_observations",
            F.coalesce("index_verified", F.lit(False)).alias("snapshot_provenance_verified"),
        ).alias("data_quality"),
    )
    return rounded(j.select("period_id", report.alias("report")))


def write_period_reports(reports: DataFrame, periods: DataFrame, output_dir: str) -> None:
    """Write one JSON document per period and the summaries over all of them.

    * ``<output_dir>/reports/period_id=<id>/``: the document as JSON text;
    * ``<output_dir>/summary``: period_id, year, the rounded risk metrics and the ranked top holdings;
    * ``<output_dir>/strategies``: the accepted years of each index and parameter set, with holdings, highlights and averages;
    * ``<output_dir>/summary_text``: one display line per period.
    """
    reports = cut_lineage(reports)
    docs = reports.select("period_id", F.to_json("report").alias("value"))
    docs.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period_id").text(os.path.join(output_dir, "reports"))
    summary = reports.select(
        "period_id", "report.year", *[F.col(f"report.portfolio.risk_metrics.{m}").alias(m)
                                      for m in ["annual_return", "volatility", "sharpe_ratio", "max_drawdown"]],
        F.col("report.portfolio.allocations.top_holdings").alias("top_holdings"),
    )
    summary.write.mode("overwrite").parquet(os.path.join(output_dir, "summary"))
    strategy_summary(reports, periods).write.mode("overwrite").parquet(os.path.join(output_dir, "strategies"))
    lines = summary.orderBy("period_id").select(
        F.concat_ws(
            " | ",
            F.col("period_id").cast("string"),
            F.col("year").cast("string"),
            percent_text(F.col("annual_return")),
            percent_text(F.col("volatility")),
            ratio_text(F.col("sharpe_ratio")),
            percent_text(F.col("max_drawdown")),
        ).alias("value")
    )
    lines.write.mode("overwrite").text(os.path.join(output_dir, "summary_text"))
