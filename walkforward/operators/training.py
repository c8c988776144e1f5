"""Training windows, asset screening, common-window selection and the fit.

For each period with valid parameters the training window is the last
``lookback`` trading-calendar dates strictly before eval_start.  Assets with
fewer than ``min_obs`` returns in it are excluded; then the most-missing
candidates are removed until ``min_obs`` dates remain on which every
remaining candidate has a return.  Nothing is imputed.

The removal loop has a closed form.  A candidate's missing count is taken
over the whole window and never changes, so candidates leave in the fixed
order (missing desc, ticker asc).  Rank them 1..n in that order; for every
window date let ``m`` be the largest rank that lacks a return on it (0 if
none).  After removing ranks 1..k the complete dates are those with
``m <= k``, so the loop stops at ``k`` = the ``min_obs``-th smallest ``m``,
and fails if fewer than the needed assets remain.  Two windows and an
aggregate replace the loop.

Screening and selection never build the panel of all tickers on all dates.
They read the gaps of each ticker's returns (``walkforward.operators.spans``):
a window's missing dates are counted from them, and only missing cells are
generated to find the dates that some candidate lacks.

Every group here is one period: at most ``lookback`` dates times the members
of one index snapshot.
"""

from __future__ import annotations

import sys
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkforward import params
from walkforward.functions import sharpe
from walkforward.operators import prices, spans
from walkforward.operators.evaluation import period_windows, window_panel
from walkforward.session import cut_lineage

# Worker processes may not have this package on their path; the grouped-map
# functions and the solver travel with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[sharpe.__name__])


#: Tickers in one block of a covariance matrix; a task holds the returns of two blocks.
COVARIANCE_BLOCK = 512


class TrainingStages:
    """The frames of the selection stage of a set of periods.

    ``periods`` is the periods table, ``priced`` the requested tickers per
    period (``priced_universe``), ``calendar`` the trading calendar and
    ``returns`` the daily returns.  Each stage is materialised once when first
    used (``cut_lineage``), so later stages and the readiness record read it
    instead of re-planning the whole chain.
    """

    def __init__(self, periods: DataFrame, priced: DataFrame, calendar: DataFrame, returns: DataFrame):
        self.periods = periods
        valid = periods.where(params.valid_parameters(F.col("max_weight"), F.col("lookback"), F.col("min_obs")))
        self._valid = valid
        self.calendar = calendar
        self.returns = returns
        self.priced = priced

    @cached_property
    def windows(self) -> DataFrame:
        return cut_lineage(
            period_windows(self._valid, self.calendar).select(
                "period_id", "max_weight", "min_obs", "train_first", "train_last", "eval_first", "eval_last",
                "eval_start", "eval_end",
            )
        )

    def training_panel(self) -> DataFrame:
        """(period_id, ticker, trade_date, ret) of every requested ticker on every training date, ret NULL when missing."""
        requested = self.priced.select("period_id", "ticker")
        panel = window_panel(requested, self.windows, "train_first", "train_last", self.calendar, self.returns)
        return panel.select("period_id", "ticker", "trade_date", "ret")

    def _training_spans(self, tickers: DataFrame) -> DataFrame:
        """``tickers`` (period_id, ticker, ...) with the first and last calendar position of their training window."""
        bounds = self.windows.select("period_id", F.col("train_first").alias("first"), F.col("train_last").alias("last"))
        return tickers.join(bounds.where("first <= last"), "period_id")

    @cached_property
    def _gaps(self) -> DataFrame:
        return cut_lineage(spans.return_gaps(self.returns, self.calendar, self.priced))

    @cached_property
    def _missing(self) -> DataFrame:
        """(period_id, ticker, gap_first, gap_last): positions in the training window on which a requested ticker has no return."""
        return cut_lineage(spans.gaps_in_spans(self._training_spans(self.priced.select("period_id", "ticker")), self._gaps))

    # Screening --------------------------------------------------------------

    def observation_screen(self) -> DataFrame:
        return self._screen

    @cached_property
    def _screen(self) -> DataFrame:
        lacking = self._missing.groupBy("period_id", "ticker").agg(F.sum(F.col("gap_last") - F.col("gap_first") + 1).alias("lacking"))
        asked = self._training_spans(self.priced.select("period_id", "ticker")).join(lacking, ["period_id", "ticker"], "left")
        missing = F.coalesce("lacking", F.lit(0))
        counts = asked.select("period_id", "ticker", (F.col("last") - F.col("first") + 1 - missing).alias("n_obs"), missing.alias("missing"))
        screened = counts.join(self.windows.select("period_id", "min_obs", "max_weight"), "period_id")
        eligible = F.col("n_obs") >= F.col("min_obs")
        reason = F.when(~eligible, F.concat(F.lit("insufficient_training_observations:"),
                                              F.col("n_obs").cast("string")))
        return cut_lineage(screened.select(
            "period_id", "ticker", F.col("n_obs").cast("long"), eligible.alias("eligible"),
            reason.alias("reason"), F.col("missing").cast("long"), "min_obs", "max_weight",
        ))

    @cached_property
    def _candidate_rows(self) -> DataFrame:
        """Eligible tickers of periods with enough of them, ranked for removal."""
        screen = self.observation_screen().where(F.col("eligible"))
        per_period = Window.partitionBy("period_id")
        ranked = screen.withColumn("n_candidates", F.count(F.lit(1)).over(per_period)).withColumn(
            "need", params.assets_needed(F.col("max_weight"))
        )
        ranked = ranked.where(F.col("n_candidates") >= F.col("need"))
        order = Window.partitionBy("period_id").orderBy(F.desc("missing"), "ticker")
        return cut_lineage(ranked.withColumn("removal_rank", F.row_number().over(order)))

    def _candidates(self) -> DataFrame:
        return self._candidate_rows

    def _date_marks(self) -> DataFrame:
        return self._marks

    @cached_property
    def _marks(self) -> DataFrame:
        """(period_id, obs_no, m): largest removal rank lacking a return at that position, where any does."""
        cands = self._candidates().select("period_id", "ticker", "removal_rank")
        cells = self._missing.join(cands, ["period_id", "ticker"]).select(
            "period_id", "removal_rank", F.explode(F.sequence("gap_first", "gap_last")).alias("obs_no"))
        return cut_lineage(cells.groupBy("period_id", "obs_no").agg(F.max("removal_rank").alias("m")))

    def _cuts(self) -> DataFrame:
        return self._cut_rows

    @cached_property
    def _cut_rows(self) -> DataFrame:
        """(period_id, cut, n_candidates, need, ok): ranks 1..cut are removed."""
        wanted = self.windows.select("period_id", "min_obs", (F.col("train_last") - F.col("train_first") + 1).alias("n_window"))
        marked = self._date_marks().groupBy("period_id").agg(F.count("*").alias("n_marked"))
        # Dates that no candidate lacks come first in the order of m; the others follow by their mark.
        beyond = wanted.join(marked, "period_id", "left").select(
            "period_id", (F.col("min_obs") - F.col("n_window") + F.coalesce("n_marked", F.lit(0))).alias("beyond"))
        order = Window.partitionBy("period_id").orderBy("m", "obs_no")
        nth = self._date_marks().withColumn("pos", F.row_number().over(order)).join(beyond, "period_id").where(F.col("pos") == F.col("beyond"))
        sizes = self._candidates().groupBy("period_id").agg(
            F.first("n_candidates").alias("n_candidates"), F.first("need").alias("need")
        )
        found = sizes.join(beyond, "period_id").join(nth.select("period_id", "m"), "period_id", "left")
        cuts = found.withColumn("cut", F.when(F.col("beyond") <= 0, 0).otherwise(F.col("m")))
        ok = F.col("cut").isNotNull() & (F.col("n_candidates") - F.col("cut") >= F.col("need"))
        return cut_lineage(cuts.select("period_id", "cut", "n_candidates", "need", ok.alias("ok")))

    def common_window_selection(self) -> DataFrame:
        return self._selection

    @cached_property
    def _selection(self) -> DataFrame:
        cands = self._candidates()
        cuts = self._cuts().where(F.col("ok")).select("period_id", "cut")
        chosen = cands.join(cuts, "period_id")
        kept = F.col("removal_rank") > F.col("cut")
        reason = F.when(~kept, F.concat(F.lit("removed_to_restore_common_training_window:missing="),
                                         F.col("missing").cast("string")))
        return cut_lineage(
            chosen.select("period_id", "ticker", "missing", kept.alias("kept"), reason.alias("reason"))
        )

    def exclusion_reasons(self) -> DataFrame:
        screened = self.observation_screen().where(~F.col("eligible")).select("period_id", "ticker", "reason")
        removed = self.common_window_selection().where(~F.col("kept")).select("period_id", "ticker", "reason")
        return screened.unionByName(removed)

    # Readiness --------------------------------------------------------------

    def period_readiness(self, verdicts: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Status per periods row: the first failed precondition, or ready.

        ``verdicts`` is index_verdicts and ``snapshots`` the as-of snapshot
        per period (``snapshot_asof``).
        """
        p = self.periods.select("period_id", "index_code", "max_weight", "lookback", "min_obs")
        verified = verdicts.where(F.col("verified")).select("index_code", F.lit(True).alias("index_ok"))
        snap = snapshots.select("period_id", F.lit(True).alias("has_snapshot"))
        requested = self.priced.groupBy("period_id").agg(F.count(F.lit(1)).alias("n_requested"))
        window = self.windows.select(
            "period_id", F.greatest(F.col("train_last") - F.col("train_first") + 1, F.lit(0)).alias("n_window")
        )
        screen = self.observation_screen().groupBy("period_id").agg(
            F.count(F.when(F.col("eligible"), 1)).alias("n_eligible")
        )
        cuts = self._cuts().select("period_id", "cut", "ok")
        complete = self._complete_dates().groupBy("period_id").agg(F.count(F.lit(1)).alias("n_complete"))
        kept = self.common_window_selection().where(F.col("kept")).groupBy("period_id").agg(
            F.count(F.lit(1)).alias("n_kept")
        )
        j = (
            p.join(verified, "index_code", "left")
            .join(snap, "period_id", "left")
            .join(requested, "period_id", "left")
            .join(window, "period_id", "left")
            .join(screen, "period_id", "left")
            .join(cuts, "period_id", "left")
            .join(complete, "period_id", "left")
            .join(kept, "period_id", "left")
        )
        valid = params.valid_parameters(F.col("max_weight"), F.col("lookback"), F.col("min_obs"))
        n_requested = F.coalesce(F.col("n_requested"), F.lit(0))
        n_window = F.coalesce(F.col("n_window"), F.lit(0))
        n_eligible = F.coalesce(F.col("n_eligible"), F.lit(0))
        status = (
            F.when(~valid, F.lit("invalid_parameters"))
            .when(F.col("index_ok").isNull(), F.lit("index_not_verified"))
            .when(F.col("has_snapshot").isNull(), F.lit("no_snapshot"))
            .when(n_requested == 0, F.lit("no_priced_member"))
            .when(n_window == 0, F.lit("empty_training_window"))
            .when(n_eligible < params.assets_needed(F.col("max_weight")), F.lit("too_few_assets"))
            .when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("no_common_window"))
            .otherwise(F.lit("ready"))
        )
        staged = j.withColumn("status", status)
        early = ["invalid_parameters", "index_not_verified", "no_snapshot"]
        ready = F.col("status") == "ready"
        return staged.select(
            "period_id",
            "status",
            F.when(~F.col("status").isin(early), n_requested).cast("long").alias("requested_assets"),
            F.when(ready, F.col("n_kept")).cast("long").alias("eligible_assets"),
            F.when(~F.col("status").isin(*early, "no_priced_member"), n_window).cast("long").alias(
                "lookback_observations"
            ),
            F.when(ready, F.col("n_complete")).cast("long").alias("complete_training_observations"),
        )

    # Training data of ready periods ------------------------------------------

    def _complete_dates(self) -> DataFrame:
        """(period_id, trade_date) on which every kept ticker has a return."""
        return self._complete

    @cached_property
    def _complete(self) -> DataFrame:
        cuts = self._cuts().where(F.col("ok")).select("period_id", "cut")
        lost = self._date_marks().join(cuts, "period_id").where(F.col("m") > F.col("cut")).select("period_id", "obs_no")
        dates = prices.explode_positions(self._training_spans(cuts), "first", "last", self.calendar)
        return cut_lineage(dates.join(lost, ["period_id", "obs_no"], "left_anti").select("period_id", "trade_date"))

    def kept_returns(self) -> DataFrame:
        """(period_id, ticker, trade_date, ret) of kept tickers on complete dates."""
        return self._kept_returns

    @cached_property
    def _kept_returns(self) -> DataFrame:
        kept = self.common_window_selection().where(F.col("kept")).select("period_id", "ticker")
        rows = spans.returns_in_spans(self._training_spans(kept), self.returns, self.calendar)
        return cut_lineage(rows.join(self._complete_dates(), ["period_id", "trade_date"]))

    def training_means(self) -> DataFrame:
        return self.kept_returns().groupBy("period_id", "ticker").agg(F.avg("ret").alias("mean_ret"))

    def training_covariance(self) -> DataFrame:
        """Sample covariance of every unordered pair of kept tickers per period.

        Tickers are dealt to blocks of ``COVARIANCE_BLOCK``, and one grouped-map
        task takes the returns of two blocks, so a period of any width is spread
        over many tasks.  A return goes to as many tasks as its period has
        blocks: one in most cases.
        """
        schema = T.StructType(
            [
                T.StructField("period_id", T.LongType()),
                T.StructField("ticker_a", T.StringType()),
                T.StructField("ticker_b", T.StringType()),
                T.StructField("cov", T.DoubleType()),
            ]
        )
        kept = self.common_window_selection().where(F.col("kept")).select("period_id", "ticker")
        own = Window.partitionBy("period_id")
        place = F.row_number().over(own.orderBy("ticker")) - 1
        dealt = kept.select("period_id", "ticker", F.floor(place / COVARIANCE_BLOCK).alias("block"),
                            F.floor((F.count("*").over(own) - 1) / COVARIANCE_BLOCK).alias("last_block"))
        rows = self.kept_returns().join(dealt, ["period_id", "ticker"]).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")))
        pairs = rows.select("period_id", "ticker", "trade_date", "ret", "block",
                            F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
        return pairs.groupBy("period_id", "block_a", "block_b").applyInPandas(sharpe.covariance_pairs, schema)

    def max_sharpe_fit(self) -> DataFrame:
        """Fitted weights of every kept ticker of each ready period, with the
        fit's acceptance status ('accepted' or the first failed test)."""
        schema = T.StructType(
            [
                T.StructField("period_id", T.LongType()),
                T.StructField("ticker", T.StringType()),
                T.StructField("weight", T.DoubleType()),
                T.StructField("fit_status", T.StringType()),
            ]
        )
        kept = self.common_window_selection().where(F.col("kept")).select("period_id", "ticker")
        caps = self.windows.select("period_id", "max_weight")
        rows = spans.packed_returns_in_spans(self._training_spans(kept.join(caps, "period_id")), self.returns, self.calendar)
        return rows.groupBy("period_id").applyInPandas(sharpe.fit_group, schema)

    def max_sharpe_weights(self) -> DataFrame:
        fits = self.max_sharpe_fit()
        return fits.where(F.col("fit_status") == "accepted").select("period_id", "ticker", "weight")

    def fit_failures(self) -> DataFrame:
        """(period_id, fit_status) of periods whose fit failed its acceptance tests."""
        return self.max_sharpe_fit().where(F.col("fit_status") != "accepted").select(
            "period_id", "fit_status"
        ).distinct()

    # Bounds and quality ------------------------------------------------------

    def window_bounds(self) -> DataFrame:
        """First and last complete training and evaluation dates per ready period."""
        train = self._complete_dates().groupBy("period_id").agg(
            F.min("trade_date").alias("training_start"), F.max("trade_date").alias("training_end")
        )
        kept = self.common_window_selection().where(F.col("kept")).select("period_id", "ticker")
        bounds = self.windows.select("period_id", F.col("eval_first").alias("first"), F.col("eval_last").alias("last"))
        # Only the dates that some kept ticker lacks are generated for each ticker.
        lost = spans.gaps_in_spans(kept.join(bounds, "period_id"), self._gaps).select(
            "period_id", F.explode(F.sequence("gap_first", "gap_last")).alias("obs_no")).distinct()
        dates = prices.explode_positions(kept.select("period_id").distinct().join(bounds, "period_id"), "first", "last", self.calendar)
        full = dates.join(lost, ["period_id", "obs_no"], "left_anti").groupBy("period_id").agg(
            F.min("trade_date").alias("evaluation_start"), F.max("trade_date").alias("evaluation_end")
        )
        return train.join(full, "period_id", "left").select(
            "period_id", "training_start", "training_end", "evaluation_start", "evaluation_end"
        )

    def data_quality(self, readiness: DataFrame) -> DataFrame:
        """Stored data-quality record of each ready period."""
        ready = readiness.where(F.col("status") == "ready")
        excluded = self.exclusion_reasons().groupBy("period_id").agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("ticker", "reason")))).alias("excluded")
        )
        empty = F.create_map().cast("map<string,string>")
        return ready.join(excluded, "period_id", "left").select(
            "period_id",
            "requested_assets",
            "eligible_assets",
            F.coalesce(F.col("excluded"), empty).alias("excluded_assets"),
            F.lit("trading_observations").alias("lookback_unit"),
            "lookback_observations",
            "complete_training_observations",
            F.lit(True).alias("snapshot_provenance_verified"),
        )

