"""The command line: ``python -m shelfscope <command>``, or the same under ``spark-submit``.

The exit code is 1 if a job failed, a batch job refused any input or the daily job found no run, and
2 for bad arguments.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfscope.functions.dates import parse_date
from shelfscope.operators.runs import FEED, SOURCE_MODES
from shelfscope.operators.search import HITS_PER_TERM
from shelfscope.plans import catalog, dimensions, exports, ingest, maintenance
from shelfscope.plans.adoption import adopt_warehouse
from shelfscope.plans.bucketing import build_bucketed_star
from shelfscope.plans.compaction import TARGET_FILE_BYTES, compact_facts
from shelfscope.plans.quarantine import quarantine_responses
from shelfscope.plans.refresh import refresh_all
from shelfscope.plans.repair import repair_warehouse
from shelfscope.plans.tracking_pack import publish_tracking_pack
from shelfscope.plans.volatility_table import refresh_volatility
from shelfscope.registry import discover_queries
from shelfscope.schemas import CATALOG_ROWS, OBSERVATIONS
from shelfscope.scratch import scratch_scope
from shelfscope.session import build_session
from shelfscope.sources.fact_files import LayoutError
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import DATE_RANGE_SETTINGS, Warehouse, read_star
from shelfscope.streaming import alerts, dashboards, loader, monitors

log = logging.getLogger(__name__)

_STREAMS = {
    "load": loader.SnapshotLoader,
    "daily-trend": dashboards.DailyTrend,
    "brand-stockouts": dashboards.BrandStockouts,
    "current-prices": dashboards.CurrentPrices,
    "price-drops": alerts.PriceDropAlerts,
    "restocks": alerts.RestockEvents,
}
_MONITORS = {
    "feed-health": monitors.FeedHealth,
    "mismatches": monitors.SourceMismatches,
}
_FULL_HISTORY_PREFIXES = ("sources.", "operators.", "plans.", "streaming.")
_PATH_ARG_HELP = {
    "landing": "folder with the landed input tables",
    "warehouse": "folder of the star schema",
    "source": "folder of the existing warehouse, which is only read",
    "output": "folder for the results",
    "catalog": "catalog CSV file, folder or glob, or a .parquet table of their lines",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    start_date = getattr(args, "first", None)
    end_date = getattr(args, "last", None)
    if (start_date or dt.date.min) > (end_date or dt.date.max):
        parser.error("--first must not lie after --last")
    if (start_date or end_date) and getattr(args, "name", "").startswith(
        _FULL_HISTORY_PREFIXES
    ):
        parser.error("only reports, audits and models take a window")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            return 1 if args.run(spark, args) else 0
    except (AnalysisException, LayoutError, OSError) as error:
        log.error("%s", error)
        return 1


def _catalog(spark: SparkSession, args: Namespace) -> bool:
    """build the catalog CSV from landed search responses"""
    result = catalog.build_catalog(
        spark, args.landing, args.output, args.per_term, args.date
    )
    return result.products == 0


def _setup(spark: SparkSession, args: Namespace) -> bool:
    """create the warehouse if absent and load catalog CSV files into it"""
    result = dimensions.set_up_warehouse(spark, args.catalog, args.warehouse)
    return not result.refused_files.isEmpty()


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """take over an existing warehouse as a new one that daily loads can extend"""
    adopt_warehouse(spark, args.source, args.warehouse)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """mend broken references and log every change"""
    action_counts = (
        repair_warehouse(Warehouse(spark, args.warehouse)).groupBy("action").count()
    )
    log.info("changes in the repair log: %s", dict(action_counts.collect()))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """merge small fact files"""
    compact_facts(Warehouse(spark, args.warehouse), args.target_bytes)


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """load the runs of one day and quarantine their failed responses"""
    warehouse = Warehouse(spark, args.warehouse)
    quarantine_path = args.quarantine or args.warehouse
    report = ingest.ingest_day(
        warehouse, args.landing, args.date, args.mode, quarantine_path
    )
    return report.failed_runs > 0 or report.all_runs == 0


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """load the runs that were started for past dates"""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        ingest.backfill(warehouse, args.landing, args.dates, args.mode).failed_runs > 0
    )


def _catch_up(spark: SparkSession, args: Namespace) -> bool:
    """load every logged run of every source"""
    return (
        ingest.ingest_runs(Warehouse(spark, args.warehouse), args.landing).failed_runs
        > 0
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """write the dashboard's CSVs, the five business questions and the findings"""
    warehouse = Warehouse(spark, args.warehouse)
    bucketed_path = f"{warehouse.location}/bucketed"
    star = (
        build_bucketed_star(warehouse, bucketed_path, args.buckets)
        if args.buckets
        else warehouse.star()
    )
    publish_tracking_pack(star, args.output, args.first, args.last)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """write a stratified sample of whole product histories as CSV"""
    exports.export_sample(read_star(spark, args.warehouse), args.output)


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """set up, load the whole feed and export"""
    return (
        refresh_all(spark, args.landing, args.warehouse, args.output).load.failed_runs
        > 0
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """add the failed provider responses to the quarantine table"""
    quarantine_responses(spark, args.landing, args.output)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """add new catalog SKUs and load the readings that were skipped for them"""
    landed_dfs = (
        read_table(spark, args.landing, table) for table in (CATALOG_ROWS, OBSERVATIONS)
    )
    maintenance.recover_unknown_skus(Warehouse(spark, args.warehouse), *landed_dfs)


def _update_activity(spark: SparkSession, args: Namespace) -> None:
    """set each product's active flag from its recent facts"""
    maintenance.update_activity(Warehouse(spark, args.warehouse))


def _update_volatility(spark: SparkSession, args: Namespace) -> None:
    """bring the stored volatility report up to date"""
    refresh_volatility(Warehouse(spark, args.warehouse), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """run a streaming job on the landing feed"""
    job = _STREAMS[args.job](Warehouse(spark, args.warehouse), args.output)
    job.start(args.landing, args.every).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """run a streaming check on the landing provider responses"""
    _MONITORS[args.job](spark, args.output).start(
        args.landing, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """run a named report, audit, model or job preview"""
    session = spark.newSession() if args.first or args.last else spark
    for conf_key, date in zip(DATE_RANGE_SETTINGS, (args.first, args.last)):
        if date:
            session.conf.set(conf_key, date.isoformat())
    result_df = discover_queries()[args.name](session, args.folder)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand. ``handler`` returns a truthy value if the job rejected any input."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    def add_date_range_args(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--first", help="leave out the facts before this date", **date_kwargs
        )
        subparser.add_argument(
            "--last", help="leave out the facts after this date", **date_kwargs
        )
        return subparser

    date_kwargs = {"type": parse_date, "metavar": "yyyy-MM-dd"}
    subparser = add_command("catalog", _catalog, "landing", "output")
    subparser.add_argument(
        "--per-term", type=int, default=HITS_PER_TERM, help="hits to keep"
    )
    subparser.add_argument("--date", help="default: today", **date_kwargs)
    add_command("setup", _setup, "catalog", "warehouse")
    add_command("adopt", _adopt, "source", "warehouse")
    subparser = add_command("ingest", _ingest, "landing", "warehouse")
    subparser.add_argument(
        "--quarantine", help="folder for failed responses; default: the warehouse"
    )
    subparser.add_argument("--date", help="default: today", **date_kwargs)
    subparser.add_argument("--mode", choices=SOURCE_MODES, default=FEED)
    subparser = add_command("backfill", _backfill, "landing", "warehouse")
    subparser.add_argument("--dates", nargs="+", help="default: all", **date_kwargs)
    subparser.add_argument("--mode", choices=SOURCE_MODES, default=FEED)
    add_command("catch-up", _catch_up, "landing", "warehouse")
    subparser = add_date_range_args(
        add_command("export", _export, "warehouse", "output")
    )
    subparser.add_argument(
        "--buckets", type=int, help="keep and use a copy bucketed by product"
    )
    add_command("repair", _repair, "warehouse")
    subparser = add_command("compact", _compact, "warehouse")
    subparser.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="size of a file"
    )
    add_command("sample", _sample, "warehouse", "output")
    add_command("refresh", _refresh, "landing", "warehouse", "output")
    add_command("quarantine", _quarantine, "landing", "output")
    add_command("recover", _recover, "landing", "warehouse")
    add_command("update-activity", _update_activity, "warehouse")
    add_command("update-volatility", _update_volatility, "warehouse", "output")
    for subparser, jobs in (
        (add_command("stream", _stream, "landing", "warehouse", "output"), _STREAMS),
        (add_command("monitor", _monitor, "landing", "output"), _MONITORS),
    ):
        subparser.add_argument("job", choices=jobs)
        subparser.add_argument(
            "--every", help="keep running at an interval such as '10 minutes'"
        )
    subparser = add_date_range_args(add_command("query", _query))
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    subparser.add_argument(
        "folder", help="folder with the warehouse and any landed input it needs"
    )
    subparser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print otherwise"
    )
    return parser
