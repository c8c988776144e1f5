"""Allocation reports: entries, summaries, buckets and rankings per period.

All of these work on given weights (``allocations``), so they apply equally
to fitted weights.  Rankings filter ``row_number`` against a literal, which
Spark plans as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward import params


def distinct_allocations(allocations: DataFrame) -> DataFrame:
    """Allocation rows with exact repeats counted once."""
    return allocations.select("period_id", "ticker", "weight").dropDuplicates(["period_id", "ticker", "weight"])


def allocation_entries(allocations: DataFrame, ticker_names: DataFrame) -> DataFrame:
    """Report entries: distinct rows with a non-NaN weight and a display name ('' if none)."""
    entries = distinct_allocations(allocations).where(~F.isnan("weight"))
    names = ticker_names.select("ticker", F.col("name").alias("fallback_name"))
    joined = entries.join(names, "ticker", "left")
    return joined.select(
        "period_id", "ticker", F.coalesce(F.col("fallback_name"), F.lit("")).alias("name"), "weight"
    )


def _bucket_label(weight: Column) -> Column:
    expr = None
    for label, lower, upper in params.WEIGHT_BUCKETS:
        cond = weight >= F.lit(lower)
        if upper is not None:
            cond = cond & (weight < F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def allocation_summary(entries: DataFrame) -> DataFrame:
    """Constituent counts and top-3 / top-10 weight per period."""
    rank = F.row_number().over(Window.partitionBy("period_id").orderBy(F.desc("weight"), "ticker"))
    ranked = entries.withColumn("rank", rank)
    agg = ranked.groupBy("period_id").agg(
        F.count(F.lit(1)).alias("total_constituents"),
        F.count(F.when(F.col("weight") > 0, 1)).alias("invested_constituents"),
        F.sum(F.when(F.col("rank") <= 3, F.col("weight"))).alias("top3_weight"),
        F.sum(F.when(F.col("rank") <= params.TOP_HOLDINGS, F.col("weight"))).alias("top10_weight"),
    )
    return agg.select(
        "period_id",
        F.col("total_constituents").cast("long"),
        F.col("invested_constituents").cast("long"),
        (F.col("total_constituents") - F.col("invested_constituents")).cast("long").alias("zero_weight_constituents"),
        "top3_weight",
        "top10_weight",
    )


def weight_buckets(entries: DataFrame) -> DataFrame:
    """Four rows per period: count and weight share of each weight bucket.

    One aggregate per period carries all four buckets, then ``inline``
    unpacks them, so empty buckets appear without a join.
    """
    labelled = entries.withColumn("label", _bucket_label(F.col("weight")))
    aggs = []
    for label, _, _ in params.WEIGHT_BUCKETS:
        in_bucket = F.col("label") == F.lit(label)
        aggs.append(
            F.struct(
                F.lit(label).alias("label"),
                F.count(F.when(in_bucket, 1)).cast("long").alias("bucket_count"),
                F.coalesce(F.sum(F.when(in_bucket, F.col("weight"))), F.lit(0.0)).alias("weight_share"),
            )
        )
    per_period = labelled.groupBy("period_id").agg(F.array(*aggs).alias("buckets"))
    return per_period.select("period_id", F.inline("buckets"))


def top_holdings(entries: DataFrame, k: int = params.TOP_HOLDINGS) -> DataFrame:
    """The k largest weights per period, ranked; ties by ticker."""
    rank = F.row_number().over(Window.partitionBy("period_id").orderBy(F.desc("weight"), "ticker"))
    return (
        entries.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("period_id", F.col("rank").cast("int"), "ticker", "name", "weight")
    )


def smallest_active(entries: DataFrame, k: int = params.SMALLEST_ACTIVE) -> DataFrame:
    """The k smallest positive weights per period, ascending; ties by ticker."""
    position = F.row_number().over(Window.partitionBy("period_id").orderBy("weight", "ticker"))
    return (
        entries.where(F.col("weight") > 0)
        .withColumn("position", position)
        .where(F.col("position") <= k)
        .select("period_id", F.col("position").cast("int"), "ticker", "name", "weight")
    )


def bucket_samples(entries: DataFrame, k: int = params.BUCKET_SAMPLE) -> DataFrame:
    """The k heaviest entries of each non-empty bucket per period."""
    labelled = entries.withColumn("label", _bucket_label(F.col("weight"))).where(F.col("label").isNotNull())
    position = F.row_number().over(Window.partitionBy("period_id", "label").orderBy(F.desc("weight"), "ticker"))
    return (
        labelled.withColumn("position", position)
        .where(F.col("position") <= k)
        .select("period_id", "label", F.col("position").cast("int"), "ticker", "name", "weight")
    )


def weight_violations(weights: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per failed check of a period's weights.

    Magnitudes below 1e-12 count as 0.  Checks: all finite, finite weights
    sum to 1 within 1e-7, none below -1e-8, none above the period's cap plus
    1e-8.  Nothing is clipped or renormalised.
    """
    w = F.col("weight")
    snapped = F.when(F.abs(w) < F.lit(params.SNAP_ZERO), F.lit(0.0)).otherwise(w)
    finite = ~F.isnan(w) & (F.abs(w) != F.lit(float("inf")))
    caps = periods.select("period_id", "max_weight")
    checked = (
        distinct_allocations(weights)
        .withColumn("w", snapped)
        .join(caps, "period_id", "left")
        .groupBy("period_id")
        .agg(
            F.bool_or(~finite).alias("any_non_finite"),
            F.sum(F.when(finite, F.col("w"))).alias("finite_sum"),
            F.min(F.when(finite, F.col("w"))).alias("min_w"),
            F.bool_or(finite & (F.col("w") > F.col("max_weight") + F.lit(params.BOUND_TOLERANCE))).alias("over_cap"),
        )
    )
    failed = F.array_compact(
        F.array(
            F.when(F.col("any_non_finite"), F.lit("non_finite")),
            F.when(
                F.abs(F.coalesce(F.col("finite_sum"), F.lit(0.0)) - F.lit(1.0)) > F.lit(params.SUM_TOLERANCE),
                F.lit("sum_not_one"),
            ),
            F.when(F.col("min_w") < F.lit(-params.BOUND_TOLERANCE), F.lit("below_zero")),
            F.when(F.coalesce(F.col("over_cap"), F.lit(False)), F.lit("above_cap")),
        )
    )
    return checked.select("period_id", F.explode(failed).alias("violation"))


def weight_entries(priced: DataFrame, allocations: DataFrame, ticker_names: DataFrame) -> DataFrame:
    """Every requested ticker of a period with its name and weight (0 when unallocated).

    Name: the snapshot name unless NULL, else the fallback name unless NULL,
    else ''.
    """
    weights = distinct_allocations(allocations)
    names = ticker_names.select("ticker", F.col("name").alias("fallback_name"))
    joined = priced.join(weights, ["period_id", "ticker"], "left").join(names, "ticker", "left")
    return joined.select(
        "period_id",
        "ticker",
        F.coalesce(F.col("name"), F.col("fallback_name"), F.lit("")).alias("name"),
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        "member_ord",
    )


# DuckDB statements over ``allocations``, ``ticker_names`` and ``periods``
# views, used as independent checks.  NaN is recognised from its text, since
# DuckDB orders a NaN with the sign bit set like a number.
ENTRIES_CTE = """
entries AS (
  SELECT e.period_id, e.ticker, e.weight, coalesce(n.name, '') AS name
  FROM (SELECT DISTINCT period_id, ticker, weight FROM allocations
        WHERE lower(CAST(weight AS VARCHAR)) NOT LIKE '%nan%') e
  LEFT JOIN ticker_names n ON n.ticker = e.ticker
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY weight DESC, ticker) AS rnk FROM entries
),
bucketed AS (
  SELECT *, CASE WHEN weight >= 0.10 THEN '>=10%' WHEN weight >= 0.05 THEN '5%-10%'
                 WHEN weight >= 0.01 THEN '1%-5%' WHEN weight >= 0 THEN '<1%' END AS label
  FROM entries
)"""

ALLOCATION_SUMMARY_SQL = "WITH" + ENTRIES_CTE + """
SELECT period_id, count(*) AS total_constituents,
       count(*) FILTER (WHERE weight > 0) AS invested_constituents,
       count(*) - count(*) FILTER (WHERE weight > 0) AS zero_weight_constituents,
       sum(weight) FILTER (WHERE rnk <= 3) AS top3_weight,
       sum(weight) FILTER (WHERE rnk <= 10) AS top10_weight
FROM ranked GROUP BY period_id"""

WEIGHT_BUCKETS_SQL = "WITH" + ENTRIES_CTE + """,
labels(label) AS (VALUES ('>=10%'), ('5%-10%'), ('1%-5%'), ('<1%'))
SELECT p.period_id, l.label, count(b.ticker) AS bucket_count, coalesce(sum(b.weight), 0.0) AS weight_share
FROM (SELECT DISTINCT period_id FROM entries) p
CROSS JOIN labels l
LEFT JOIN bucketed b ON b.period_id = p.period_id AND b.label = l.label
GROUP BY p.period_id, l.label"""

TOP_HOLDINGS_SQL = "WITH" + ENTRIES_CTE + """
SELECT period_id, CAST(rnk AS INTEGER) AS rank, ticker, name, weight FROM ranked WHERE rnk <= 10"""

SMALLEST_ACTIVE_SQL = "WITH" + ENTRIES_CTE + """
SELECT period_id, CAST(position AS INTEGER) AS position, ticker, name, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY weight, ticker) AS position
  FROM entries WHERE weight > 0
) s WHERE position <= 5"""

BUCKET_SAMPLES_SQL = "WITH" + ENTRIES_CTE + """
SELECT period_id, label, CAST(position AS INTEGER) AS position, ticker, name, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY period_id, label ORDER BY weight DESC, ticker) AS position
  FROM bucketed WHERE label IS NOT NULL
) s WHERE position <= 5"""

WEIGHT_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT period_id, ticker, weight FROM allocations),
s AS (
  SELECT d.period_id, lower(CAST(d.weight AS VARCHAR)) LIKE '%nan%' OR lower(CAST(d.weight AS VARCHAR)) LIKE '%inf%' AS bad,
         CASE WHEN abs(d.weight) < 1e-12 THEN 0.0 ELSE d.weight END AS w, p.max_weight
  FROM d LEFT JOIN periods p ON p.period_id = d.period_id
),
agg AS (
  SELECT period_id, bool_or(bad) AS non_finite,
         coalesce(sum(w) FILTER (WHERE NOT bad), 0.0) AS total,
         min(w) FILTER (WHERE NOT bad) AS lowest,
         coalesce(bool_or(NOT bad AND w > max_weight + 1e-8), false) AS over_cap
  FROM s GROUP BY period_id
)
SELECT period_id, 'non_finite' AS violation FROM agg WHERE non_finite
UNION ALL SELECT period_id, 'sum_not_one' FROM agg WHERE abs(total - 1.0) > 1e-7
UNION ALL SELECT period_id, 'below_zero' FROM agg WHERE lowest < -1e-8
UNION ALL SELECT period_id, 'above_cap' FROM agg WHERE over_cap"""
