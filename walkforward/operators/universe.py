"""Index memberships: provenance checks, the quarantine gate and as-of universes.

Memberships are full snapshots per index, keyed by raw date text.  Before
any of them is used the index's evidence records are checked; a single
violation quarantines every snapshot of that index.  Checks return
DataFrames of violations, so all indexes are checked in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward.functions.dates import iso_text, parse_key_date

STATUS_VERIFIED = "verified"


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_date() -> Column:
    return F.lit(None).cast("date")


def snapshot_key_dates(memberships: DataFrame) -> DataFrame:
    """One row per (index_code, snapshot_key) with its date, ISO text and member count."""
    keys = memberships.groupBy("index_code", "snapshot_key").agg(F.count("ticker").alias("members"))
    date = parse_key_date(F.col("snapshot_key"))
    return keys.select(
        "index_code",
        "snapshot_key",
        date.alias("snapshot_date"),
        iso_text(date).alias("iso_text"),
        F.col("members").cast("long"),
    )


def snapshot_violations(memberships: DataFrame, evidence: DataFrame) -> DataFrame:
    """Invalid keys, dates reached by several keys, empty snapshots and
    indexes with evidence but no memberships."""
    keys = snapshot_key_dates(memberships)
    invalid = keys.where(F.col("snapshot_date").isNull()).select(
        "index_code", F.lit("invalid_snapshot_key").alias("violation"), "snapshot_key", "snapshot_date"
    )
    duplicate = (
        keys.where(F.col("snapshot_date").isNotNull())
        .groupBy("index_code", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n_keys"))
        .where(F.col("n_keys") > 1)
        .select(
            "index_code",
            F.lit("duplicate_snapshot_date").alias("violation"),
            _null_str().alias("snapshot_key"),
            "snapshot_date",
        )
    )
    empty = keys.where(F.col("members") == 0).select(
        "index_code", F.lit("empty_snapshot").alias("violation"), "snapshot_key", "snapshot_date"
    )
    no_data = (
        evidence.select("index_code")
        .distinct()
        .join(memberships.select("index_code").distinct(), "index_code", "left_anti")
        .select(
            "index_code",
            F.lit("empty_dataset").alias("violation"),
            _null_str().alias("snapshot_key"),
            _null_date().alias("snapshot_date"),
        )
    )
    return invalid.unionByName(duplicate).unionByName(empty).unionByName(no_data)


def _record_dates(evidence: DataFrame) -> DataFrame:
    return evidence.where(F.col("snapshot_key").isNotNull()).withColumn(
        "record_date", parse_key_date(F.col("snapshot_key"))
    )


def provenance_coverage(memberships: DataFrame, evidence: DataFrame) -> DataFrame:
    """Per index and date: snapshot without record, record without snapshot, or both."""
    snaps = (
        memberships.select("index_code", parse_key_date(F.col("snapshot_key")).alias("snapshot_date"))
        .where(F.col("snapshot_date").isNotNull())
        .distinct()
        .withColumn("has_snapshot", F.lit(True))
    )
    records = (
        _record_dates(evidence)
        .where(F.col("record_date").isNotNull())
        .select("index_code", F.col("record_date").alias("snapshot_date"))
        .distinct()
        .withColumn("has_record", F.lit(True))
    )
    both = snaps.join(records, ["index_code", "snapshot_date"], "full_outer")
    side = (
        F.when(F.col("has_snapshot") & F.col("has_record"), F.lit("matched"))
        .when(F.col("has_snapshot").isNotNull(), F.lit("missing_record"))
        .otherwise(F.lit("unknown_record"))
    )
    return both.select("index_code", "snapshot_date", side.alias("side"))


def provenance_violations(memberships: DataFrame, evidence: DataFrame) -> DataFrame:
    """Every violation of each index's provenance status and evidence records."""
    indexes = memberships.select("index_code").unionByName(evidence.select("index_code")).distinct()
    status = evidence.groupBy("index_code").agg(
        F.bool_and(F.col("dataset_status").eqNullSafe(F.lit(STATUS_VERIFIED))).alias("all_verified")
    )
    not_verified = (
        indexes.join(status, "index_code", "left")
        .where(~F.coalesce(F.col("all_verified"), F.lit(False)))
        .select(
            "index_code",
            F.lit("status_not_verified").alias("violation"),
            _null_date().alias("snapshot_date"),
            _null_str().alias("raw_key"),
        )
    )
    records = _record_dates(evidence)
    invalid = records.where(F.col("record_date").isNull()).select(
        "index_code",
        F.lit("invalid_record_date").alias("violation"),
        _null_date().alias("snapshot_date"),
        F.col("snapshot_key").alias("raw_key"),
    )
    per_date = (
        records.where(F.col("record_date").isNotNull())
        .groupBy("index_code", "record_date")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.first("as_of").alias("as_of"),
            F.first("source_url").alias("source_url"),
            F.first("published_at").alias("published_at"),
            F.first("retrieved_at").alias("retrieved_at"),
            F.first("file_sha256").alias("file_sha256"),
            F.first("verified_by").alias("verified_by"),
        )
        .withColumnRenamed("record_date", "snapshot_date")
    )
    duplicate = per_date.where(F.col("n_records") > 1).select(
        "index_code",
        F.lit("duplicate_record_date").alias("violation"),
        "snapshot_date",
        _null_str().alias("raw_key"),
    )
    coverage = provenance_coverage(memberships, evidence)
    unmatched = coverage.where(F.col("side") != "matched").select(
        "index_code", F.col("side").alias("violation"), "snapshot_date", _null_str().alias("raw_key")
    )
    matched = (
        coverage.where(F.col("side") == "matched")
        .join(per_date.where(F.col("n_records") == 1), ["index_code", "snapshot_date"])
    )

    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    checks = [
        ("as_of_mismatch", ok(parse_key_date(F.col("as_of")) == F.col("snapshot_date"))),
        ("source_url_not_https", ok(F.col("source_url").startswith("https://"))),
        ("published_at_invalid", parse_key_date(F.col("published_at")).isNotNull()),
        ("retrieved_at_invalid", parse_key_date(F.col("retrieved_at")).isNotNull()),
        ("sha256_invalid", ok(F.lower(F.col("file_sha256")).rlike(r"^[0-9a-f]{64}\z"))),
        ("verifier_missing", ok(F.col("verified_by") != F.lit(""))),
    ]
    failed = F.array_compact(F.array(*[F.when(~passed, F.lit(code)) for code, passed in checks]))
    field_violations = matched.select(
        "index_code",
        F.explode(failed).alias("violation"),
        "snapshot_date",
        _null_str().alias("raw_key"),
    )
    return (
        not_verified.unionByName(invalid)
        .unionByName(duplicate)
        .unionByName(unmatched)
        .unionByName(field_violations)
    )


def index_verdicts(memberships: DataFrame, evidence: DataFrame) -> DataFrame:
    """Per index: verified, or quarantined with its violation count and codes."""
    indexes = memberships.select("index_code").unionByName(evidence.select("index_code")).distinct()
    violations = snapshot_violations(memberships, evidence).select("index_code", "violation").unionByName(
        provenance_violations(memberships, evidence).select("index_code", "violation")
    )
    counted = violations.groupBy("index_code").agg(
        F.count(F.lit(1)).alias("violations"),
        F.array_sort(F.collect_set("violation")).alias("codes"),
    )
    joined = indexes.join(counted, "index_code", "left")
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    message = F.when(n > 0, F.concat(F.lit("quarantined: "), F.array_join(F.col("codes"), ", ")))
    return joined.select("index_code", (n == 0).alias("verified"), n.alias("violations"), message.alias("message"))


class QuarantinedIndexError(RuntimeError):
    """A requested index failed its provenance checks."""


def verified_memberships(
    memberships: DataFrame,
    evidence: DataFrame,
    strict: bool = False,
    requested_indexes: DataFrame | None = None,
    verified_indexes: DataFrame | None = None,
) -> DataFrame:
    """Membership rows of verified indexes only, with snapshot dates.

    In strict mode the run fails, listing each blocked index's message, when
    an index of ``requested_indexes`` (a frame with ``index_code``; by
    default every index) is quarantined.  The check collects one row per
    blocked index.  ``verified_indexes`` may pass verdicts already computed
    (the ``index_code`` of verified indexes).
    """
    if verified_indexes is not None and not strict:
        rows = memberships.join(verified_indexes, "index_code", "left_semi").where(F.col("ticker").isNotNull())
        return rows.select(
            "index_code",
            parse_key_date(F.col("snapshot_key")).alias("snapshot_date"),
            "ticker",
            "name",
            "member_ord",
        )
    verdicts = index_verdicts(memberships, evidence)
    if strict:
        wanted = verdicts if requested_indexes is None else verdicts.join(
            requested_indexes.select("index_code").distinct(), "index_code", "left_semi"
        )
        blocked = wanted.where(~F.col("verified")).select("index_code", "message").orderBy("index_code").collect()
        if blocked:
            lines = [f"{row.index_code}: {row.message}" for row in blocked]
            raise QuarantinedIndexError("memberships quarantined\n" + "\n".join(lines))
    ok = verdicts.where(F.col("verified")).select("index_code")
    rows = memberships.join(ok, "index_code", "left_semi").where(F.col("ticker").isNotNull())
    return rows.select(
        "index_code",
        parse_key_date(F.col("snapshot_key")).alias("snapshot_date"),
        "ticker",
        "name",
        "member_ord",
    )


def all_member_tickers(verified: DataFrame) -> DataFrame:
    """Distinct member tickers of verified indexes, with how many list them."""
    return verified.groupBy("ticker").agg(F.count_distinct("index_code").cast("long").alias("indexes"))


def union_names(verified: DataFrame) -> DataFrame:
    """One name per ticker from its latest snapshot; ties to the smallest index_code.

    An aggregate, not a window, so a ticker listed by every index is
    combined map-side before the shuffle.
    """
    days = F.datediff(F.col("snapshot_date"), F.lit("1970-01-01").cast("date"))
    order = F.when(F.col("name").isNotNull(), F.struct((-days).alias("d"), F.col("index_code")))
    return verified.groupBy("ticker").agg(F.min_by("name", order).alias("name"))


def _snapshots(verified: DataFrame) -> DataFrame:
    """(index_code, snapshot_date, prev_date, next_date) of verified snapshots."""
    snaps = verified.select("index_code", "snapshot_date").distinct()
    w = Window.partitionBy("index_code").orderBy("snapshot_date")
    return snaps.select(
        "index_code",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def membership_changes(verified: DataFrame) -> DataFrame:
    """Joiners and leavers of each index between consecutive snapshots."""
    snaps = _snapshots(verified)
    current = (
        verified.select("index_code", "snapshot_date", "ticker")
        .join(snaps.where(F.col("prev_date").isNotNull()).select("index_code", "snapshot_date"),
              ["index_code", "snapshot_date"], "left_semi")
        .withColumn("in_current", F.lit(True))
    )
    previous = (
        verified.select("index_code", "snapshot_date", "ticker")
        .join(snaps.where(F.col("next_date").isNotNull()), ["index_code", "snapshot_date"])
        .select("index_code", F.col("next_date").alias("snapshot_date"), "ticker")
        .withColumn("in_previous", F.lit(True))
    )
    both = current.join(previous, ["index_code", "snapshot_date", "ticker"], "full_outer")
    change = (
        F.when(F.col("in_previous").isNull(), F.lit("joined"))
        .when(F.col("in_current").isNull(), F.lit("left"))
    )
    return both.select("index_code", "snapshot_date", "ticker", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def membership_history(verified: DataFrame, bars: DataFrame) -> DataFrame:
    """From when until when each index listed a ticker under one name, and when the ticker traded.

    A row covers consecutive snapshots of an index; ``valid_to`` is the first
    snapshot after them, NULL while the listing stands.  A new name or a return
    after an absence starts a new row.  The windows hold one index's snapshots.
    """
    in_turn = Window.partitionBy("index_code").orderBy("snapshot_date")
    snaps = _snapshots(verified).select("index_code", "snapshot_date", "next_date", F.row_number().over(in_turn).alias("n"))
    listed = verified.select("index_code", "snapshot_date", "ticker", "name").distinct().join(snaps, ["index_code", "snapshot_date"])
    # Within an unbroken run the snapshot's number and the row's number grow together.
    run = F.col("n") - F.row_number().over(Window.partitionBy("index_code", "ticker", "name").orderBy("n"))
    runs = listed.withColumn("run", run).groupBy("index_code", "ticker", "name", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "n").alias("valid_to"))
    traded = bars.groupBy("ticker").agg(F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date"))
    return runs.drop("run").join(traded, "ticker", "left").select(
        "index_code", "ticker", "name", "valid_from", "valid_to", "first_trade_date", "last_trade_date")


def snapshot_member_counts(verified: DataFrame, bars: DataFrame) -> DataFrame:
    """Per verified snapshot: members, joiners, leavers and members never priced."""
    priced = bars.select("ticker").distinct().withColumn("priced", F.lit(True))
    members = (
        verified.select("index_code", "snapshot_date", "ticker")
        .join(priced, "ticker", "left")
        .groupBy("index_code", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("priced").isNull(), 1)).alias("unpriced"),
        )
    )
    changes = membership_changes(verified).groupBy("index_code", "snapshot_date").agg(
        F.count(F.when(F.col("change") == "joined", 1)).alias("joiners"),
        F.count(F.when(F.col("change") == "left", 1)).alias("leavers"),
    )
    out = members.join(changes, ["index_code", "snapshot_date"], "left")
    return out.select(
        "index_code",
        "snapshot_date",
        F.col("members").cast("long"),
        F.coalesce(F.col("joiners"), F.lit(0)).cast("long").alias("joiners"),
        F.coalesce(F.col("leavers"), F.lit(0)).cast("long").alias("leavers"),
        F.col("unpriced").cast("long"),
    )


def snapshot_asof(periods: DataFrame, verified: DataFrame) -> DataFrame:
    """(period_id, index_code, snapshot_date): the latest verified snapshot
    on or before each period's eval_start.

    Each snapshot is valid from its date until the next one, so a period
    matches exactly one range; the join is an equi-join on index_code with
    the range as a condition, over small dimension tables.
    """
    snaps = _snapshots(verified).select("index_code", "snapshot_date", "next_date")
    p = periods.select("period_id", "index_code", "eval_start")
    cond = (
        (p.index_code == snaps.index_code)
        & (p.eval_start >= snaps.snapshot_date)
        & (snaps.next_date.isNull() | (p.eval_start < snaps.next_date))
    )
    return p.join(snaps, cond).select("period_id", p.index_code, "snapshot_date")


def universe_asof(periods: DataFrame, verified: DataFrame) -> DataFrame:
    """Members of each period's as-of snapshot: period_id, ticker, snapshot_date, name, member_ord."""
    chosen = snapshot_asof(periods, verified)
    return chosen.join(verified, ["index_code", "snapshot_date"]).select(
        "period_id", "ticker", "snapshot_date", "name", "member_ord"
    )


def priced_universe(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of members with a price series at any time; others vanish silently."""
    priced = bars.select("ticker").distinct()
    return universe.join(priced, "ticker", "left_semi").select(
        "period_id", "ticker", "snapshot_date", "name", "member_ord"
    )


# DuckDB statements over ``memberships`` and ``membership_evidence`` views,
# used as independent checks.  A key is a date only when it fully matches
# YYYY-MM-DD or YYYYMMDD and names a real day.
KEY_DATE_SQL = """CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE)
END"""

SNAPSHOT_KEY_DATES_SQL = """
WITH keys AS (
  SELECT index_code, snapshot_key, count(ticker) AS members FROM memberships GROUP BY index_code, snapshot_key
), dated AS (
  SELECT *, """ + KEY_DATE_SQL.format(c="snapshot_key") + """ AS snapshot_date FROM keys
)
SELECT index_code, snapshot_key, snapshot_date, strftime(snapshot_date, '%Y-%m-%d') AS iso_text, members
FROM dated"""

PROVENANCE_COVERAGE_SQL = """
WITH snaps AS (
  SELECT DISTINCT index_code, """ + KEY_DATE_SQL.format(c="snapshot_key") + """ AS snapshot_date FROM memberships
), records AS (
  SELECT DISTINCT index_code, """ + KEY_DATE_SQL.format(c="snapshot_key") + """ AS snapshot_date
  FROM membership_evidence WHERE snapshot_key IS NOT NULL
)
SELECT coalesce(s.index_code, r.index_code) AS index_code, coalesce(s.snapshot_date, r.snapshot_date) AS snapshot_date,
       CASE WHEN s.index_code IS NOT NULL AND r.index_code IS NOT NULL THEN 'matched'
            WHEN s.index_code IS NOT NULL THEN 'missing_record' ELSE 'unknown_record' END AS side
FROM (SELECT * FROM snaps WHERE snapshot_date IS NOT NULL) s
FULL OUTER JOIN (SELECT * FROM records WHERE snapshot_date IS NOT NULL) r
  ON s.index_code = r.index_code AND s.snapshot_date = r.snapshot_date"""

_KEYS_CTE = """
keys AS (
  SELECT index_code, snapshot_key, count(ticker) AS members,
         """ + KEY_DATE_SQL.format(c="snapshot_key") + """ AS snapshot_date
  FROM memberships GROUP BY index_code, snapshot_key
)"""

SNAPSHOT_VIOLATIONS_SQL = "WITH" + _KEYS_CTE + """
SELECT index_code, 'invalid_snapshot_key' AS violation, snapshot_key, snapshot_date FROM keys WHERE snapshot_date IS NULL
UNION ALL
SELECT index_code, 'duplicate_snapshot_date', NULL, snapshot_date FROM keys
WHERE snapshot_date IS NOT NULL GROUP BY index_code, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT index_code, 'empty_snapshot', snapshot_key, snapshot_date FROM keys WHERE members = 0
UNION ALL
SELECT DISTINCT e.index_code, 'empty_dataset', NULL, CAST(NULL AS DATE) FROM membership_evidence e
WHERE e.index_code NOT IN (SELECT index_code FROM memberships)"""

PROVENANCE_VIOLATIONS_SQL = """
WITH indexes AS (
  SELECT index_code FROM memberships UNION SELECT index_code FROM membership_evidence
), records AS (
  SELECT *, """ + KEY_DATE_SQL.format(c="snapshot_key") + """ AS record_date
  FROM membership_evidence WHERE snapshot_key IS NOT NULL
), snaps AS (
  SELECT DISTINCT index_code, """ + KEY_DATE_SQL.format(c="snapshot_key") + """ AS snapshot_date FROM memberships
), per_date AS (
  SELECT index_code, record_date, count(*) AS n, any_value(as_of) AS as_of, any_value(source_url) AS source_url,
         any_value(published_at) AS published_at, any_value(retrieved_at) AS retrieved_at,
         any_value(file_sha256) AS file_sha256, any_value(verified_by) AS verified_by
  FROM records WHERE record_date IS NOT NULL GROUP BY index_code, record_date
), matched AS (
  SELECT p.* FROM per_date p JOIN snaps s ON s.index_code = p.index_code AND s.snapshot_date = p.record_date
  WHERE p.n = 1
)
SELECT i.index_code, 'status_not_verified' AS violation, CAST(NULL AS DATE) AS snapshot_date, NULL AS raw_key
FROM indexes i
WHERE NOT coalesce((SELECT bool_and(dataset_status = 'verified') FROM membership_evidence e
                    WHERE e.index_code = i.index_code), false)
UNION ALL
SELECT index_code, 'invalid_record_date', NULL, snapshot_key FROM records WHERE record_date IS NULL
UNION ALL
SELECT index_code, 'duplicate_record_date', record_date, NULL FROM per_date WHERE n > 1
UNION ALL
SELECT s.index_code, 'missing_record', s.snapshot_date, NULL FROM snaps s
WHERE s.snapshot_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM per_date p WHERE p.index_code = s.index_code AND p.record_date = s.snapshot_date)
UNION ALL
SELECT p.index_code, 'unknown_record', p.record_date, NULL FROM per_date p
WHERE NOT EXISTS (SELECT 1 FROM snaps s WHERE s.index_code = p.index_code AND s.snapshot_date = p.record_date)
UNION ALL
SELECT index_code, 'as_of_mismatch', record_date, NULL FROM matched
WHERE NOT coalesce(""" + KEY_DATE_SQL.format(c="as_of") + """ = record_date, false)
UNION ALL
SELECT index_code, 'source_url_not_https', record_date, NULL FROM matched
WHERE NOT coalesce(starts_with(source_url, 'https://'), false)
UNION ALL
SELECT index_code, 'published_at_invalid', record_date, NULL FROM matched
WHERE """ + KEY_DATE_SQL.format(c="published_at") + """ IS NULL
UNION ALL
SELECT index_code, 'retrieved_at_invalid', record_date, NULL FROM matched
WHERE """ + KEY_DATE_SQL.format(c="retrieved_at") + """ IS NULL
UNION ALL
SELECT index_code, 'sha256_invalid', record_date, NULL FROM matched
WHERE NOT coalesce(regexp_full_match(lower(file_sha256), '[0-9a-f]{64}'), false)
UNION ALL
SELECT index_code, 'verifier_missing', record_date, NULL FROM matched
WHERE verified_by IS NULL OR verified_by = ''"""
