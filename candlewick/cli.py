"""Run one job over a data folder and store its result.

    python -m candlewick JOB DATA_DIR OUTPUT [--format parquet] [--master local[8]]

The result is written to ``OUTPUT`` (which must not exist) in the chosen
format; ``--list`` prints the job names. On a cluster, leave ``--master``
out and submit with ``spark-submit -m candlewick`` or the equivalent.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans import (
    daily,
    history,
    indicators,
    live,
    messages,
    model,
    pages,
    quality,
    snapshots,
    strategy,
    ticks,
)
from candlewick.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that runs from the command line, by name."""
    modules = [ticks, messages, daily, history, pages, snapshots, live, indicators, model, quality,
               strategy]
    names = {
        ticks: ["ohlc_candles", "daily_candles", "candle_series", "newest_candles",
                "candle_series_per_name", "direction_labels", "candle_name_options",
                "latest_change", "latest_metrics", "snapshot_at_minute", "change_rate_series",
                "pivot_prices", "dedup_ticks", "mean_change", "daily_close_rollup",
                "rank_changes"],
        messages: ["message_candles", "clean_quotes_compat", "quote_rejects",
                   "late_message_report", "collector_gaps", "redelivered_messages"],
        daily: ["snapshot_change", "snapshot_market_cap", "snapshot_price", "snapshot_volume",
                "asset_name_options", "day_options", "minute_options", "growth_between",
                "growth_year_to_date", "monthly_growth", "symbol_means", "price_history",
                "market_cap_history", "volume_history", "change_history", "calendar_grid",
                "missing_days", "compound_returns", "volume_momentum", "market_share",
                "total_market_cap_series", "implied_supply", "weekly_candles",
                "change_quantiles_approx", "top_movers", "market_breadth", "max_drawdown"],
        history: ["history_bars_typed", "history_backfill", "unmatched_history_bars",
                  "history_daily_reconciliation", "unified_daily_history"],
        pages: ["listing_page_ingest", "page_candles"],
        snapshots: ["snapshot_publish", "snapshot_file_load"],
        live: ["live_quote_ingest", "live_candle_stream", "live_latest_quotes",
               "live_daily_rollup", "late_candle_repair", "live_comparison_dashboard",
               "live_merged_ticks", "live_collector_comparison", "surge_episodes"],
        indicators: ["moving_average_close", "bollinger_bands", "rsi_14", "ema_close",
                     "ema_close_daily", "realized_volatility"],
        model: ["price_direction_model"],
        strategy: ["chart_patterns", "crossover_backtest", "crossover_tuning", "market_beta",
                   "fall_rebounds", "size_group_growth"],
        quality: ["live_daily_reconciliation", "asset_quote_gaps", "stablecoin_peg_deviation",
                  "day_change_audit"],
    }
    return {name: getattr(module, name) for module in modules for name in names[module]}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("give JOB, DATA_DIR and OUTPUT")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0
