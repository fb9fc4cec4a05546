"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.analytics.views import register_fact_view, register_views
from landfall.catalog import discover_entry_points
from landfall.model.labels import IncompleteCodeBookError
from landfall.model.notifications import NotificationRules
from landfall.model.star import RawStar, find_lake, open_star
from landfall.model.tables import ARRIVALS, NEWS, NOTIFICATIONS
from landfall.plans.build import build_lake, get_table_sizes
from landfall.plans.city_revisions import demographics_weekly_merge
from landfall.plans.corrections import merge_delivery
from landfall.plans.daily_run import DAILY_OUTBOX, run_daily
from landfall.plans.dimensions import get_partition_inventory
from landfall.plans.facts import backfill
from landfall.plans.incremental import refresh_lake
from landfall.plans.label_refresh import labels_monthly_refresh
from landfall.plans.monthly_load import MONTHLY_ARRIVALS, load_months
from landfall.plans.personal_refresh import personal_monthly_refresh
from landfall.plans.publish import publish_checked_lake
from landfall.plans.serving import arrival_serving_summary
from landfall.plans.weekly_cases import fact_weekly_cases
from landfall.quality.checks import QualityError, full_report, assert_checks_passed
from landfall.sources.deliveries import (
    SOURCE_FOLDERS,
    Deliveries,
    MissingSourceError,
    read_source,
)
from landfall.sources.files import stream_files
from landfall.storage.lake import Lake, MissingTableError
from landfall.storage.scratch import materialize
from landfall.storage.upserts import compact
from landfall.streaming.feed_quality import start_feed_quality
from landfall.streaming.feeds import await_all, open_feed
from landfall.streaming.file_intake import start_file_intake
from landfall.streaming.notifications import Bulletin, start_notifications
from landfall.streaming.port_counts import start_port_counts
from landfall.streaming.presence import COUNTED_VERSIONS, start_visitors_present
from landfall.streaming.same_day import start_same_day_matches
from landfall.streaming.sinks import StreamSink
from landfall.streaming.updates import start_arrival_updates, start_news_updates

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

REFRESH_JOBS = {
    "cases": fact_weekly_cases,
    "cities": demographics_weekly_merge,
    "labels": labels_monthly_refresh,
    "personal": personal_monthly_refresh,
    "summary": arrival_serving_summary,
}

# Maps each streaming job to its start function and the inputs passed before the sink argument.
STREAMING_JOBS = {
    "arrival-updates": (start_arrival_updates, "arrivals"),
    "feed-quality": (start_feed_quality, "arrivals", "labels"),
    "file-intake": (start_file_intake, "files"),
    "news-updates": (start_news_updates, "articles"),
    "notifications": (start_notifications, "arrivals", "bulletin"),
    "port-counts": (start_port_counts, "arrivals"),
    "same-day-matches": (start_same_day_matches, "arrivals", "articles"),
    "visitors-present": (start_visitors_present, "arrivals", "labels"),
}
# Tables that streaming jobs upsert into. Pending versions are compacted when the run ends.
UPSERT_TARGETS = {
    "arrival-updates": ARRIVALS,
    "news-updates": NEWS,
    "visitors-present": COUNTED_VERSIONS,
}

_SHOW_NUM_ROWS = 50
_SHOW_TRUNCATE_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if a check fails or an input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"landfall {args.name}").getOrCreate()
    try:
        args.command(spark, args)
    except (
        QualityError,
        MissingSourceError,
        MissingTableError,
        IncompleteCodeBookError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all ten tables from the source files."""
    _show(build_lake(spark, args.source, args.lake, _rules(args), args.run_id))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a release, and publish it if it passes the checks."""
    _enforce_quality_report(
        publish_checked_lake(spark, args.source, args.lake, _rules(args))
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run duplicate key, row count and empty data checks on the stored dimensions."""
    lake = find_lake(spark, args.lake) or Lake(spark, args.lake)
    _enforce_quality_report(
        materialize(full_report(lake, RawStar.at(spark, args.source)))
    )


def _load_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load arrivals by reporting month, leaving other months unchanged."""
    lake = Lake(spark, args.lake)
    load_months(read_source(spark, args.source, "arrivals"), lake, args.months or None)
    _show(get_table_sizes(lake, [MONTHLY_ARRIVALS]))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of arrivals and corrections, keeping the latest version of each record."""
    delivery = read_source(spark, args.source, "arrivals")
    _show(
        merge_delivery(delivery, Lake(spark, args.lake)).groupBy("merge_action").count()
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update all tables in an existing lake with new deliveries from any source."""
    lake = Lake(spark, args.lake)
    refresh_lake(lake, Deliveries(spark, args.source).table_or_empty, _rules(args))
    _show(get_table_sizes(lake))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a weekly or monthly refresh job."""
    _show(REFRESH_JOBS[args.what](spark, args.source, args.lake))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the fact table from --first-day to --last-day, leaving other dates unchanged."""
    lake, rules = Lake(spark, args.lake), _rules(args)
    backfill(
        open_star(spark, args.source), lake, rules.first_day, rules.last_day, rules
    )
    _show(get_partition_inventory(lake, [NOTIFICATIONS]))


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the run date's new notifications to the outbox."""
    lake = Lake(spark, args.lake)
    run_daily(RawStar.at(spark, args.source), lake, args.run_date, _rules(args))
    _show(get_partition_inventory(lake, [DAILY_OUTBOX]))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the folders under a landing root."""
    sas_folder, sas_glob = SOURCE_FOLDERS["arrival_files"]
    dimensions_root = args.dimensions or args.lake
    input_factories = {
        "arrivals": lambda: open_feed(spark, f"{args.landing}/arrivals", "arrivals"),
        "articles": lambda: open_feed(spark, f"{args.landing}/articles", "articles"),
        "files": lambda: stream_files(spark, f"{args.landing}/{sas_folder}", sas_glob),
        "labels": lambda: open_star(spark, dimensions_root).labels,
        "bulletin": lambda: Bulletin.of(open_star(spark, dimensions_root)),
    }
    start_job, *input_names = STREAMING_JOBS[args.job]
    sink = StreamSink(Lake(spark, args.lake), args.interval)
    await_all(start_job(*[input_factories[name]() for name in input_names], sink))
    if args.job in UPSERT_TARGETS:
        compact(sink.lake, UPSERT_TARGETS[args.job])


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any entry point of the library by name."""
    _write_or_show(discover_entry_points()[args.report](spark, args.root), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the star schema in Spark SQL."""
    register_views(open_star(spark, args.root))
    register_fact_view(find_lake(spark, args.root))
    _write_or_show(spark.sql(args.statement), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall")
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(
                path_arg, help=f"the {path_arg} folder: a local path or a Hadoop URI"
            )
        return subparser

    build_parser = _add_rule_options(add_command("build", _build, "source", "lake"))
    build_parser.add_argument(
        "--run-id", help="a retry with the same id keeps the finished tables"
    )
    _add_rule_options(add_command("publish", _publish, "source", "lake"))
    add_command("check", _check, "source", "lake")
    load_parser = add_command("load-months", _load_months, "source", "lake")
    load_parser.add_argument(
        "months", nargs="*", type=_parse_year_month, metavar="YYYY-MM"
    )
    add_command("merge", _merge, "source", "lake")
    _add_rule_options(add_command("update", _update, "source", "lake"))
    add_command("refresh", _refresh, "source", "lake").add_argument(
        "what", choices=REFRESH_JOBS
    )
    _add_rule_options(add_command("backfill", _backfill, "source", "lake"))
    daily_parser = _add_rule_options(
        add_command("daily-run", _daily_run, "source", "lake")
    )
    daily_parser.add_argument("run_date", type=date.fromisoformat)
    stream_parser = add_command("stream", _stream, "landing", "lake")
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    stream_parser.add_argument(
        "--dimensions", help="where the dimensions are, if not in the lake"
    )
    report_parser = add_command("report", _report, "root")
    sql_parser = add_command("sql", _sql, "root")
    report_parser.add_argument(
        "report",
        choices=sorted(discover_entry_points()),
        metavar="name",
        help="%(choices)s",
    )
    sql_parser.add_argument("statement")
    for query_parser in (report_parser, sql_parser):
        query_parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    group = parser.add_argument_group(
        "notification rules", argument_default=argparse.SUPPRESS
    )
    for date_flag in ("--first-day", "--last-day"):
        group.add_argument(date_flag, type=date.fromisoformat)
    for period_flag in ("--month", "--year"):
        group.add_argument(
            period_flag, type=_parse_int_or_any, help="a number, or 'any'"
        )
    for threshold_flag in ("--min-group-count", "--min-median-age", "--max-median-age"):
        group.add_argument(threshold_flag, type=int)
    group.add_argument("--complete-articles-only", action="store_true")
    return parser


def _rules(args: argparse.Namespace) -> NotificationRules:
    field_names = [field.name for field in fields(NotificationRules)]
    return NotificationRules(
        **{name: getattr(args, name) for name in field_names if name in args}
    )


def _parse_int_or_any(text: str) -> int | None:
    return None if text == "any" else int(text)


def _parse_year_month(text: str) -> tuple[int, int]:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def _show(df: DataFrame) -> None:
    df.show(_SHOW_NUM_ROWS, _SHOW_TRUNCATE_WIDTH)


def _enforce_quality_report(report: DataFrame) -> None:
    _show(report)
    assert_checks_passed(report)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
