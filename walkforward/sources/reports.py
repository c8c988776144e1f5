"""Read yearly report documents written by earlier runs.

Bodies are parsed once into Spark's VARIANT type, which keeps numbers as the
exact decimals that were written and tells invalid JSON (NULL) apart from a
document with unexpected fields.  A report is a row whose body is valid JSON
with an integer ``year``; when a run has several reports for one year the
latest ``written_at`` (then greatest ``report_id``) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkforward.functions.dates import parse_iso_date

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _doc() -> Column:
    return F.try_parse_json(F.col("body"))


def invalid_report_files(report_files: DataFrame) -> DataFrame:
    """Report files whose body is not valid JSON, for quarantine."""
    return report_files.where(_doc().isNull()).select("report_id", "run_name", "file_name", "written_at", "body")


def reports(report_files: DataFrame) -> DataFrame:
    """(report_id, run_name, year, doc): the report that counts per run and year."""
    parsed = report_files.select("report_id", "run_name", "written_at", _doc().alias("doc"))
    year_node = F.variant_get(F.col("doc"), "$.year", "variant")
    is_integer = F.schema_of_variant(year_node).isin(_INTEGER_TYPES)
    typed = parsed.where(F.col("doc").isNotNull()).withColumn(
        "year", F.when(is_integer, F.try_variant_get(F.col("doc"), "$.year", "int"))
    )
    candidates = typed.where(F.col("year").isNotNull())
    latest = candidates.groupBy("run_name", "year").agg(
        F.max(F.struct("written_at", "report_id")).alias("latest")
    ).select("run_name", "year", F.col("latest.report_id").alias("report_id"))
    return candidates.join(latest, ["run_name", "year", "report_id"], "left_semi").select(
        "report_id", "run_name", "year", "doc"
    )


def field(path: str, type_name: str) -> Column:
    """A typed field of the report document, NULL when absent or of another shape."""
    return F.try_variant_get(F.col("doc"), path, type_name)


def evaluation_bounds(report_rows: DataFrame) -> DataFrame:
    """(run_name, year, eval_start, eval_end) from conditions.evaluation_window."""
    return report_rows.select(
        "run_name",
        "year",
        parse_iso_date(field("$.conditions.evaluation_window.start", "string")).alias("eval_start"),
        parse_iso_date(field("$.conditions.evaluation_window.end", "string")).alias("eval_end"),
    )


def stored_holdings(report_rows: DataFrame) -> DataFrame:
    """(run_name, year, doc_pos, ticker, holding_name, weight) of top_holdings in document order.

    A missing weight counts 0.
    """
    items = field("$.portfolio.allocations.top_holdings", "array<variant>")
    exploded = report_rows.select("run_name", "year", F.posexplode(items).alias("doc_pos", "h"))
    h = F.col("h")
    return exploded.select(
        "run_name",
        "year",
        "doc_pos",
        F.try_variant_get(h, "$.ticker", "string").alias("ticker"),
        F.try_variant_get(h, "$.name", "string").alias("holding_name"),
        F.coalesce(F.try_variant_get(h, "$.weight", "double"), F.lit(0.0)).alias("weight"),
    )
