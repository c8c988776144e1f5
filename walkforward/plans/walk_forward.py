"""The yearly walk-forward job: gate, returns, selection, fit and evaluation.

For every period the job resolves the as-of universe of a verified index,
screens and selects assets on the training window strictly before the
period, fits capped maximum-Sharpe weights (all periods in one grouped job)
and measures them out of sample.  No weight depends on any price dated on
or after the period's start.

``WalkForward`` builds every stage lazily from input DataFrames; the query
functions in ``walkforward.jobs`` and the writer ``run_walk_forward`` use it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkforward.operators import allocations, evaluation, prices, universe
from walkforward.operators.period_reports import period_reports, write_period_reports
from walkforward.operators.training import TrainingStages
from walkforward.session import cut_lineage
from walkforward.sources import price_store
from walkforward.sources.tables import Tables


class NotAcceptedError(RuntimeError):
    """Strict mode: some period was not accepted."""


class WalkForward:
    """All stages of the walk-forward job over one set of inputs.

    ``bars`` is the price store (ticker, trade_date, close, volume); when
    omitted it is derived from ``vendor_bars`` by the ingest rules.

    ``supplied_universe`` (period_id, ticker and optionally name) takes the
    place of index memberships: no provenance is checked, and a period without
    rows there has no universe.
    """

    def __init__(
        self,
        periods: DataFrame,
        memberships: DataFrame | None,
        evidence: DataFrame | None,
        ticker_names: DataFrame,
        vendor_bars: DataFrame | None = None,
        bars: DataFrame | None = None,
        supplied_universe: DataFrame | None = None,
    ):
        if bars is None:
            bars = price_store.normalize_bars(vendor_bars)
        self.periods = periods
        self.ticker_names = ticker_names
        # The store rows, the calendar and the returns feed every stage and
        # the calendar lookups; each is computed once.
        self.bars = cut_lineage(bars)
        self.calendar = cut_lineage(prices.trading_calendar(self.bars))
        self.returns = cut_lineage(prices.daily_returns(self.bars, self.calendar))
        if supplied_universe is None:
            self._use_memberships(memberships, evidence)
        else:
            self._use_supplied(supplied_universe)
        self.priced = cut_lineage(universe.priced_universe(self.universe, self.bars))
        self.stages = TrainingStages(periods, self.priced, self.calendar, self.returns)

    def _use_memberships(self, memberships: DataFrame, evidence: DataFrame) -> None:
        self.verdicts = cut_lineage(universe.index_verdicts(memberships, evidence))
        verified_indexes = self.verdicts.where(F.col("verified")).select("index_code")
        self.verified = cut_lineage(
            universe.verified_memberships(memberships, evidence, verified_indexes=verified_indexes)
        )
        self.snapshots = universe.snapshot_asof(self.periods, self.verified)
        self.universe = universe.universe_asof(self.periods, self.verified)

    def _use_supplied(self, supplied: DataFrame) -> None:
        name = F.col("name") if "name" in supplied.columns else F.lit(None).cast("string")
        self.universe = supplied.groupBy("period_id", "ticker").agg(F.min(name).alias("name")).select(
            "period_id", "ticker", F.lit(None).cast("date").alias("snapshot_date"), "name", F.lit(None).cast("int").alias("member_ord"))
        self.verdicts = self.periods.select("index_code").distinct().withColumn("verified", F.lit(True))
        self.snapshots = self.universe.select("period_id").distinct()

    @classmethod
    def from_tables(cls, t: Tables) -> "WalkForward":
        return cls(t.periods, t.memberships, t.membership_evidence, t.ticker_names, vendor_bars=t.vendor_bars)

    def readiness(self) -> DataFrame:
        return self.stages.period_readiness(self.verdicts, self.snapshots)

    def data_quality(self) -> DataFrame:
        return self.stages.data_quality(self.readiness())

    def result(self) -> DataFrame:
        """One row per period: status, weights, metrics and window bounds."""
        readiness = self.readiness()
        # The fit is the one Python stage; it is materialised once and reused
        # by the status, the weight lists and the evaluation.
        fits = cut_lineage(self.stages.max_sharpe_fit())
        fit_status = fits.groupBy("period_id").agg(F.first("fit_status").alias("fit_status"))
        accepted = fits.where(F.col("fit_status") == "accepted").select("period_id", "ticker", "weight")
        metrics = evaluation.allocation_risk_metrics(accepted, self.periods, self.calendar, self.returns)
        entries = allocations.weight_entries(
            self.priced.join(accepted.select("period_id").distinct(), "period_id", "left_semi"),
            accepted,
            self.ticker_names,
        )
        weight_lists = entries.groupBy("period_id").agg(
            F.array_sort(F.collect_list(F.struct("ticker", "name", "weight"))).alias("weights")
        )
        bounds = self.stages.window_bounds()
        j = (
            readiness.join(fit_status, "period_id", "left")
            .join(metrics, "period_id", "left")
            .join(weight_lists, "period_id", "left")
            .join(bounds, "period_id", "left")
        )
        ready = F.col("status") == "ready"
        status = (
            F.when(~ready, F.col("status"))
            .when(F.coalesce(F.col("fit_status"), F.lit("missing")) != "accepted", F.lit("fit_failed"))
            .when(F.col("evaluation_observations").isNull(), F.lit("no_evaluation_date"))
            .otherwise(F.lit("accepted"))
        )
        staged = j.withColumn("final_status", status)
        is_accepted = F.col("final_status") == "accepted"

        def when_accepted(name: str):
            return F.when(is_accepted, F.col(name)).alias(name)

        def when_ready(name: str):
            return F.when(ready, F.col(name)).alias(name)

        return staged.select(
            "period_id",
            F.col("final_status").alias("status"),
            when_ready("eligible_assets"),
            "weights",
            when_accepted("annual_return"),
            when_accepted("volatility"),
            when_accepted("sharpe_ratio"),
            when_accepted("max_drawdown"),
            when_accepted("evaluation_observations"),
            when_ready("training_start"),
            when_ready("training_end"),
            when_ready("evaluation_start"),
            when_ready("evaluation_end"),
        )


def run_walk_forward(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    strict: bool = True,
    supplied_universe: DataFrame | None = None,
) -> DataFrame:
    """Run the whole job from table locations and write its results.

    ``supplied_universe`` (period_id, ticker and optionally name) takes the
    place of the index memberships; step 2 is then left out.

    1. Land ``vendor_bars`` into the price store (``<output_dir>/price_store``)
       and quarantine rejected rows (``<output_dir>/ingest_rejects``).
    2. Gate memberships on provenance (quarantined indexes never reach a fit).
    3. Validate parameters, select, fit and evaluate every period from the
       stored prices.
    4. Write per-period results, exclusions, data-quality records, the
       periods whose fit failed its acceptance tests, and one report document
       per period with summaries over all of them (``<output_dir>/reports``).
    5. In strict mode fail when any period is not accepted, after writing the
       list of them; a quarantined index that a period asks for fails the run
       before any price is landed.

    Returns the per-period results as read back from ``output_dir``.
    """
    t = Tables(spark, tables_dir)
    if strict and supplied_universe is None:
        universe.verified_memberships(t.memberships, t.membership_evidence, strict=True,
                                      requested_indexes=t.periods.select("index_code"))
    store = os.path.join(output_dir, "price_store")
    price_store.land_vendor_bars(spark, t.vendor_bars, store, os.path.join(output_dir, "ingest_rejects"))
    bars = price_store.read_price_store(spark, store)
    job = WalkForward(t.periods, t.memberships, t.membership_evidence, t.ticker_names, bars=bars, supplied_universe=supplied_universe)
    results_path = os.path.join(output_dir, "periods")
    job.result().write.mode("overwrite").parquet(results_path)
    job.stages.exclusion_reasons().write.mode("overwrite").parquet(os.path.join(output_dir, "exclusions"))
    job.data_quality().write.mode("overwrite").parquet(os.path.join(output_dir, "data_quality"))
    job.stages.fit_failures().write.mode("overwrite").parquet(os.path.join(output_dir, "fit_failures"))
    written = spark.read.parquet(results_path)
    write_period_reports(period_reports(job, written), t.periods, os.path.join(output_dir, "reports"))
    if strict:
        failed = written.where(F.col("status") != "accepted").select("period_id", "status")
        if count := failed.count():
            failed_path = os.path.join(output_dir, "not_accepted")
            failed.write.mode("overwrite").parquet(failed_path)
            raise NotAcceptedError(f"{count} period(s) not accepted, listed in {failed_path}")
    return written
