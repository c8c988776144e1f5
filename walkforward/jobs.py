"""Jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  The price store is derived from ``vendor_bars`` by the ingest
rules (``walkforward.sources.price_store``); the jobs that write the store,
rejects and per-period results are in ``walkforward.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkforward import params
from walkforward.operators import allocations, comparisons, curves, evaluation, period_reports, plausibility, prices, reports, strategies, universe
from walkforward.plans.walk_forward import WalkForward
from walkforward.session import cut_lineage, shared_folder
from walkforward.sources import price_store
from walkforward.sources import reports as report_source
from walkforward.sources.tables import Tables
from walkforward.streaming import bar_ingest


def _bars(t: Tables) -> DataFrame:
    return price_store.normalize_bars(t.vendor_bars)


def _shared_bars(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Store rows and calendar, each computed once for jobs that read them in several branches."""
    bars = cut_lineage(_bars(t))
    return bars, cut_lineage(prices.trading_calendar(bars))


# Ingest and prices -----------------------------------------------------------


def ingest_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price store rows: each ticker's latest download, complete bars, market-zone dates."""
    return _bars(Tables(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor row the ingest does not keep, with one reason."""
    return price_store.ingest_rejects(Tables(spark, tables_dir).vendor_bars)


def trading_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date on which any stored ticker has a bar, numbered in order."""
    return prices.trading_calendar(_bars(Tables(spark, tables_dir)))


def price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored ticker: first and last date, bars, zero-volume bars, calendar gaps."""
    bars, calendar = _shared_bars(Tables(spark, tables_dir))
    return prices.price_coverage(bars, calendar)


def aligned_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ticker-by-date panel of closes on the trading calendar."""
    bars, calendar = _shared_bars(Tables(spark, tables_dir))
    return prices.aligned_closes(bars, calendar)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple daily returns against the previous calendar date, gaps never bridged."""
    bars, calendar = _shared_bars(Tables(spark, tables_dir))
    return prices.daily_returns(bars, calendar)


# Memberships -----------------------------------------------------------------


def snapshot_key_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw membership snapshot keys as dates and ISO text, with member counts."""
    return universe.snapshot_key_dates(Tables(spark, tables_dir).memberships)


def snapshot_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid, duplicated and empty snapshots, and evidence without memberships."""
    t = Tables(spark, tables_dir)
    return universe.snapshot_violations(t.memberships, t.membership_evidence)


def provenance_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates against evidence record dates per index."""
    t = Tables(spark, tables_dir)
    return universe.provenance_coverage(t.memberships, t.membership_evidence)


def provenance_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of each index's provenance status and records."""
    t = Tables(spark, tables_dir)
    return universe.provenance_violations(t.memberships, t.membership_evidence)


def index_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified, or quarantined with violation count and codes, per index."""
    t = Tables(spark, tables_dir)
    return universe.index_verdicts(t.memberships, t.membership_evidence)


def _verified(t: Tables) -> DataFrame:
    """Verified membership rows, computed once: several branches read them."""
    verdicts = cut_lineage(universe.index_verdicts(t.memberships, t.membership_evidence))
    ok = verdicts.where("verified").select("index_code")
    return cut_lineage(universe.verified_memberships(t.memberships, t.membership_evidence, verified_indexes=ok))


def verified_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership rows of verified indexes only, dates normalised."""
    t = Tables(spark, tables_dir)
    return universe.verified_memberships(t.memberships, t.membership_evidence)


def all_member_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers of verified indexes with the number of indexes listing them."""
    return universe.all_member_tickers(_verified(Tables(spark, tables_dir)))


def union_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display name per verified member ticker, from its latest snapshot."""
    return universe.union_names(_verified(Tables(spark, tables_dir)))


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joiners and leavers between consecutive verified snapshots."""
    return universe.membership_changes(_verified(Tables(spark, tables_dir)))


def snapshot_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, joiners, leavers and never-priced members per verified snapshot."""
    t = Tables(spark, tables_dir)
    return universe.snapshot_member_counts(_verified(t), _bars(t))


def universe_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the latest verified snapshot on or before each period start."""
    t = Tables(spark, tables_dir)
    return universe.universe_asof(t.periods, _verified(t))


def priced_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of members that have a price series at any time."""
    t = Tables(spark, tables_dir)
    return universe.priced_universe(universe.universe_asof(t.periods, _verified(t)), _bars(t))


# Allocations -----------------------------------------------------------------


def _entries(t: Tables) -> DataFrame:
    return allocations.allocation_entries(t.allocations, t.ticker_names)


def weight_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested ticker of a period with display name and given weight."""
    t = Tables(spark, tables_dir)
    bars = _bars(t)
    priced = universe.priced_universe(universe.universe_asof(t.periods, _verified(t)), bars)
    return allocations.weight_entries(priced, t.allocations, t.ticker_names)


def allocation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituent counts and top-3 / top-10 weight per period."""
    return allocations.allocation_summary(_entries(Tables(spark, tables_dir)))


def weight_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and weight share of four fixed weight buckets per period."""
    return allocations.weight_buckets(_entries(Tables(spark, tables_dir)))


def top_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest positions of each period, ranked."""
    return allocations.top_holdings(_entries(Tables(spark, tables_dir)))


def smallest_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five smallest positive positions of each period."""
    return allocations.smallest_active(_entries(Tables(spark, tables_dir)))


def bucket_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five heaviest positions of each weight bucket per period."""
    return allocations.bucket_samples(_entries(Tables(spark, tables_dir)))


def weight_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed weight checks per period: non-finite, sum, sign and cap."""
    t = Tables(spark, tables_dir)
    return allocations.weight_violations(t.allocations, t.periods)


# Evaluation of given allocations ---------------------------------------------


def _market(t: Tables) -> tuple[DataFrame, DataFrame]:
    bars, calendar = _shared_bars(t)
    return calendar, cut_lineage(prices.daily_returns(bars, calendar))


def evaluation_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns of each allocated ticker over its evaluation window."""
    t = Tables(spark, tables_dir)
    calendar, returns = _market(t)
    return evaluation.evaluation_returns(t.allocations, t.periods, calendar, returns)


def portfolio_equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return, compounded value and drawdown of each given allocation."""
    t = Tables(spark, tables_dir)
    calendar, returns = _market(t)
    return evaluation.portfolio_equity_curve(t.allocations, t.periods, calendar, returns)


def allocation_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample annual return, volatility, Sharpe ratio and drawdown per period."""
    t = Tables(spark, tables_dir)
    calendar, returns = _market(t)
    return evaluation.allocation_risk_metrics(t.allocations, t.periods, calendar, returns)


def ex_ante_sharpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample Sharpe ratio of each given allocation over its training window."""
    t = Tables(spark, tables_dir)
    calendar, returns = _market(t)
    return evaluation.ex_ante_sharpe(t.allocations, t.periods, calendar, returns)


def sharpe_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample Sharpe ratio against the ratio realised out of sample."""
    t = Tables(spark, tables_dir)
    calendar, returns = _market(t)
    ex_ante = evaluation.ex_ante_sharpe(t.allocations, t.periods, calendar, returns)
    metrics = evaluation.allocation_risk_metrics(t.allocations, t.periods, calendar, returns)
    return evaluation.sharpe_decay(ex_ante, metrics)


def parameter_set_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average out-of-sample metrics per index and parameter set."""
    t = Tables(spark, tables_dir)
    calendar, returns = _market(t)
    metrics = evaluation.allocation_risk_metrics(t.allocations, t.periods, calendar, returns)
    return evaluation.parameter_set_averages(metrics, t.periods)


def evaluation_date_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which holdings cost a period its evaluation dates, as a delisting within the year does."""
    t = Tables(spark, tables_dir)
    bars, calendar = _shared_bars(t)
    returns = cut_lineage(prices.daily_returns(bars, calendar))
    return evaluation.evaluation_date_losses(t.allocations, t.periods, calendar, returns, bars)


def restated_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each given allocation's risk metrics on the first vendor downloads and on the latest."""
    t = Tables(spark, tables_dir)

    def metrics(first: bool) -> DataFrame:
        bars = cut_lineage(price_store.normalize_bars(t.vendor_bars, first=first))
        calendar = cut_lineage(prices.trading_calendar(bars))
        return evaluation.allocation_risk_metrics(t.allocations, t.periods, calendar, cut_lineage(prices.daily_returns(bars, calendar)))

    return evaluation.restated_risk_metrics(metrics(first=True), metrics(first=False))


# Walk-forward selection, fit and evaluation ----------------------------------


def _job(t: Tables) -> WalkForward:
    return WalkForward.from_tables(t)


def training_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period's training panel: the last lookback calendar rows before its start."""
    return _job(Tables(spark, tables_dir)).stages.training_panel()


def observation_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested tickers screened for enough non-missing training returns."""
    screen = _job(Tables(spark, tables_dir)).stages.observation_screen()
    return screen.select("period_id", "ticker", "n_obs", "eligible", "reason")


def common_window_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-missing assets removed until enough complete common training dates remain."""
    return _job(Tables(spark, tables_dir)).stages.common_window_selection()


def exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested ticker excluded before the fit, with its reason."""
    return _job(Tables(spark, tables_dir)).stages.exclusion_reasons()


def period_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: first failed precondition before the fit, or ready, with counts."""
    return _job(Tables(spark, tables_dir)).readiness()


def training_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training return of each kept ticker over complete common dates."""
    return _job(Tables(spark, tables_dir)).stages.training_means()


def training_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance of every pair of kept tickers per ready period."""
    return _job(Tables(spark, tables_dir)).stages.training_covariance()


def max_sharpe_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped long-only maximum-Sharpe weights of every ready period, fitted in one job."""
    return _job(Tables(spark, tables_dir)).stages.max_sharpe_weights()


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last complete training and evaluation dates per ready period."""
    return _job(Tables(spark, tables_dir)).stages.window_bounds()


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality record of each ready period."""
    return _job(Tables(spark, tables_dir)).data_quality()


def walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole yearly job: status, weights, metrics and bounds for every period."""
    return _job(Tables(spark, tables_dir)).result()


# Stored reports and long-run curves ------------------------------------------


def _reports(t: Tables) -> DataFrame:
    return report_source.reports(t.report_files)


def _summary(t: Tables) -> DataFrame:
    return reports.period_summary(_reports(t))


def _holdings(t: Tables) -> DataFrame:
    return reports.report_holdings(_reports(t), t.ticker_names)


def report_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest stored holdings of each report, named, with evaluation bounds."""
    return _holdings(Tables(spark, tables_dir))


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored risk metrics per run and year."""
    return _summary(Tables(spark, tables_dir))


def period_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst return, lowest volatility, deepest drawdown and latest year per run."""
    return reports.period_highlights(_summary(Tables(spark, tables_dir)))


def period_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of each stored metric per run."""
    return reports.period_averages(_summary(Tables(spark, tables_dir)))


def regime_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean return and volatility up to and after the split year per run."""
    return reports.regime_averages(_summary(Tables(spark, tables_dir)))


def formatted_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of each run's yearly metrics."""
    return reports.formatted_summary(_summary(Tables(spark, tables_dir)))


def formatted_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label and weight percent of each stored top holding."""
    return reports.formatted_holdings(_holdings(Tables(spark, tables_dir)))


def report_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker that any stored report holds, how often and when, and whether it has prices."""
    t = Tables(spark, tables_dir)
    return reports.report_tickers(_holdings(t), _bars(t))


def report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year from each run's first to last report: ok, no_report or no_prices_in_range."""
    t = Tables(spark, tables_dir)
    rows = _reports(t)
    return reports.report_coverage(
        reports.period_summary(rows), rows, reports.report_holdings(rows, t.ticker_names), _bars(t)
    )


def curve_start_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run curve start and renormalised weights of each stored report's priced holdings."""
    t = Tables(spark, tables_dir)
    out = curves.curve_start_weights(_holdings(t), _bars(t))
    return out.select("run_name", "year", "ticker", "start_date", "weight")


def _long_run(t: Tables) -> DataFrame:
    bars, calendar = _shared_bars(t)
    return curves.long_run_curves(curves.curve_start_weights(_holdings(t), bars), bars, calendar)


def long_run_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored year's top holdings and buy-and-hold portfolio, rebased to 1, to the end of the data."""
    return _long_run(Tables(spark, tables_dir)).select("run_name", "year", "series", "trade_date", "value")


def final_value_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored year's portfolio and holdings ranked by final rebased value."""
    return curves.final_value_ranking(_long_run(Tables(spark, tables_dir)))


def policy_period_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-run curves with each date marked as inside or outside the studied policy period."""
    inside = F.col("trade_date").between(*[F.lit(d).cast("date") for d in params.POLICY_PERIOD])
    return long_run_performance(spark, tables_dir).withColumn("in_policy_period", inside)


# Audited memberships and supplied universes ------------------------------------


def _audited(t: Tables) -> WalkForward:
    return WalkForward(t.periods, t.audited_memberships, t.audited_evidence, t.ticker_names, vendor_bars=t.vendor_bars)


def rebalance_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each index and parameter set's fitted portfolio changes from one accepted period to the next."""
    t = Tables(spark, tables_dir)
    return comparisons.rebalance_turnover(cut_lineage(_audited(t).result()), t.periods)


def benchmark_relative_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted weights against the equal-weighted portfolio of the requested tickers, out of sample."""
    job = _audited(Tables(spark, tables_dir))
    return comparisons.benchmark_relative_metrics(cut_lineage(job.result()), job.periods, job.calendar, job.returns)


def yearly_report_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested, rounded report document per accepted period: metrics, allocations, universe and data quality."""
    job = _audited(Tables(spark, tables_dir))
    return period_reports.period_reports(job, cut_lineage(job.result().where("status = 'accepted'")))


def strategy_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted years of each index and parameter set with their holdings, highlights and averages."""
    return strategies.strategy_summary(cut_lineage(yearly_report_document(spark, tables_dir)), Tables(spark, tables_dir).periods)


def strategy_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index and parameter set's yearly results chained into one continuous record."""
    job = _audited(Tables(spark, tables_dir))
    return strategies.strategy_track_record(cut_lineage(job.result()), job.periods, job.calendar, job.returns)


def parameter_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's parameter set chosen by its earlier Sharpe ratios alone, and what that choice then earned."""
    t = Tables(spark, tables_dir)
    return strategies.parameter_choice(cut_lineage(_audited(t).result()), t.periods)


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each verified index listed a ticker under which name, and when it traded."""
    t = Tables(spark, tables_dir)
    verified = cut_lineage(universe.verified_memberships(t.audited_memberships, t.audited_evidence))
    return universe.membership_history(verified, _bars(t))


def requested_bar_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price store rows of the tickers that verified indexes ever listed, and of no others."""
    t = Tables(spark, tables_dir)
    wanted = universe.all_member_tickers(universe.verified_memberships(t.audited_memberships, t.audited_evidence))
    folder = shared_folder(spark)
    return price_store.land_requested_bars(spark, t.vendor_bars, wanted, f"{folder}/store", f"{folder}/missing_tickers")


def supplied_universe_walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and evaluate every period on the tickers of the given allocations, whatever indexes list."""
    t = Tables(spark, tables_dir)
    given = t.allocations.select("period_id", "ticker").distinct()
    job = WalkForward(t.periods, None, None, t.ticker_names, vendor_bars=t.vendor_bars, supplied_universe=given)
    accepted = F.col("status") == "accepted"
    weights = F.transform("weights", lambda w: F.struct(w["ticker"].alias("ticker"), w["weight"].alias("weight")))
    result = job.result().withColumn("weights", F.when(accepted, weights)).drop("eligible_assets")
    status = F.when(F.col("status") == "no_snapshot", "no_universe").otherwise(F.col("status"))
    return result.join(job.readiness().select("period_id", "requested_assets", "eligible_assets"), "period_id").select(
        "period_id", status.alias("status"), "requested_assets", "eligible_assets", "weights", "annual_return", "volatility",
        "sharpe_ratio", "max_drawdown", "evaluation_observations")


# Plausibility of inputs ----------------------------------------------------------


def download_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each later vendor download of a ticker changed against the one before."""
    return plausibility.download_revisions(Tables(spark, tables_dir).vendor_bars)


def snapshot_plausibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index snapshots whose members did not trade then, or are the same as before."""
    t = Tables(spark, tables_dir)
    return plausibility.snapshot_plausibility(t.memberships, *_shared_bars(t))


def report_acceptance_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every condition for adopting a result that a stored yearly report fails."""
    return plausibility.report_acceptance_violations(report_source.reports(Tables(spark, tables_dir).report_files))


# Streaming -------------------------------------------------------------------


def streaming_bar_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed vendor files into a fresh price store and return the store.

    The store and its stream checkpoint live in a new folder under the
    session's checkpoint folder.
    """
    base = shared_folder(spark)
    # As a pattern the path may be one file or a folder of part files; a plain path must be a folder.
    landing = f"{tables_dir}/vendor_bars.parque[t]"
    query = bar_ingest.start_bar_ingest(spark, landing, f"{base}/store", f"{base}/checkpoint")
    query.awaitTermination()
    return price_store.read_price_store(spark, f"{base}/store")
