"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from quotelake.lake import Lake, LakeLayout
from quotelake.plans import bulk, gates, layers, maintenance, per_asset, transform
from quotelake.quality.history import run_all_checks
from quotelake.queries.catalog import all_queries
from quotelake.schemas import HISTORY_SCHEMA
from quotelake.session import build_session
from quotelake.sinks.processed import read_processed
from quotelake.sinks.raw import read_asset_archive
from quotelake.sinks.refined import write_refined
from quotelake.sources.datasets import stream_parquet
from quotelake.sources.files import read_text_files, stream_text_files
from quotelake.sources.runs import BULK, PER_ASSET, RunSettings
from quotelake.sources.service import RestService
from quotelake.streaming import ingest, monitors, quotes

API_KEY_ENV_VAR = "QUOTE_API_KEY"

_LOAD_MODES = {
    "append": transform.append_processed,
    "merge": maintenance.insert_new_snapshots,
    "upsert": maintenance.apply_corrections,
}

_STREAMING_JOBS = {
    "responses": ingest.ingest_responses,
    "distinct": ingest.drop_redeliveries,
    "latest": quotes.follow_latest,
    "candles": quotes.follow_candles,
    "statuses": quotes.follow_statuses,
    "alerts": quotes.follow_alerts,
    "quality": monitors.follow_quality,
    "failures": monitors.follow_failures,
}

logger = logging.getLogger(__name__)


def _build_run_settings(
    args: Namespace, run_mode: str, page_count: int | None = None
) -> RunSettings:
    logical_ts = args.logical_time.replace(tzinfo=args.logical_time.tzinfo or UTC)
    return RunSettings(
        run_id=int(logical_ts.timestamp()) if args.run_id is None else args.run_id,
        run_mode=run_mode,
        logical_ts=logical_ts,
        asset_ids=args.assets,
        search_text=args.search,
        page_limit=args.limit,
        page_offset=args.offset,
        page_count=page_count,
        base_url=args.base_url,
        has_api_key=bool(os.environ.get(API_KEY_ENV_VAR)),
    )


def _ingest_per_asset(args: Namespace, lake: Lake) -> None:
    """Fetch each watchlist asset individually and append it to history."""
    service = RestService(os.environ.get(API_KEY_ENV_VAR), tasks=args.tasks)
    _warn_rejected_responses(
        per_asset.run_per_asset(_build_run_settings(args, PER_ASSET), service, lake),
        lake,
    )


def _resume_runs(args: Namespace, lake: Lake) -> None:
    """Fetch the assets missing from interrupted or partially failed per-asset runs."""
    if not os.environ.get(API_KEY_ENV_VAR):
        raise per_asset.RunRefusedError(f"{API_KEY_ENV_VAR} is not set")
    service = RestService(os.environ[API_KEY_ENV_VAR])
    _warn_rejected_responses(per_asset.resume_runs(args.since, service, lake), lake)


def _warn_rejected_responses(rejected_counts: dict[str, int], lake: Lake) -> None:
    if rejected_counts:
        logger.warning(
            "answers set aside in %s: %s",
            lake.quarantine("responses").name,
            rejected_counts,
        )


def _ingest_bulk(args: Namespace, lake: Lake) -> None:
    """Fetch all assets with pagination and append them to the bulk table, all or nothing."""
    service = RestService(os.environ.get(API_KEY_ENV_VAR), args.attempt, args.tasks)
    bulk.run_bulk(_build_run_settings(args, BULK, args.pages), service, lake)


def _transform_raw(args: Namespace, lake: Lake) -> None:
    """Transform a folder of raw JSON files into processed Parquet and append it to history."""
    transform.refresh_gold(
        read_text_files(lake.spark, args.folder, "*.json"), lake, args.strict
    )


def _ingest_raw(args: Namespace, lake: Lake) -> None:
    """Incrementally ingest raw JSON files from a folder, skipping those already loaded."""
    lake.history.prepare(HISTORY_SCHEMA)
    lake.publish_views()
    input_stream = stream_text_files(lake.spark, args.folder, "*.json")
    ingest.ingest_raw_files(input_stream, lake, args.every).awaitTermination()


def _run_stream(args: Namespace, lake: Lake) -> None:
    """Run a streaming job on a folder of response or snapshot Parquet files."""
    input_stream = stream_parquet(lake.spark, args.folder)
    _STREAMING_JOBS[args.name](input_stream, lake, args.every).awaitTermination()


def _set_baselines(args: Namespace, lake: Lake) -> None:
    """Store the latest prices in history as baselines for the `alerts` stream."""
    quotes.store_alert_baselines(lake.history.read(), lake)


def _backfill(args: Namespace, lake: Lake) -> None:
    """Reprocess a folder of raw JSON files and replace the history rows derived from them."""
    maintenance.backfill(read_text_files(lake.spark, args.folder, "*.json"), lake)


def _replay_archive(args: Namespace, lake: Lake) -> None:
    """Rebuild history rows from the responses archived by per-asset runs."""
    maintenance.replay_archive(read_asset_archive(lake.spark, lake.asset_archive), lake)


def _load_processed(args: Namespace, lake: Lake) -> None:
    """Load a folder of processed Parquet into history."""
    _LOAD_MODES[args.mode](read_processed(lake.spark, args.folder), lake.history)
    lake.publish_views()


def _load_refined(args: Namespace, lake: Lake) -> None:
    """Load a folder of refined CSV files into the bulk table, all or nothing per file."""
    bulk.load_refined_files(read_text_files(lake.spark, args.folder, "*.csv"), lake)
    lake.publish_bulk_views()


def _export_refined(args: Namespace, lake: Lake) -> None:
    """Write the bulk table as CSV to a new folder."""
    write_refined(lake.bulk_history.read(), args.folder)


def _merge_bulk_into_history(args: Namespace, lake: Lake) -> None:
    """Insert snapshots from the bulk table that are missing from history."""
    maintenance.merge_bulk_history(lake.bulk_history.read(), lake.history)
    lake.publish_views()


def _compact_history(args: Namespace, lake: Lake) -> None:
    """Deduplicate history and compact it into a few files per day."""
    maintenance.compact(lake.history, args.since)


def _compact_layers(args: Namespace, lake: Lake) -> None:
    """Compact each asset's raw and processed files for completed days."""
    layers.compact_layers(lake, args.before)


def _load_validated(args: Namespace, lake: Lake) -> None:
    """Validate a folder of processed Parquet and load the rows that pass the quality checks."""
    gates.validate_and_load(read_processed(lake.spark, args.folder), lake)


def _downsample_history(args: Namespace, lake: Lake) -> None:
    """Downsample older history to one row per asset and day."""
    maintenance.thin(lake.history, args.keep_days)


def _run_quality_checks(args: Namespace, lake: Lake) -> None:
    """Publish the views and print the quality report."""
    history = lake.history.read()
    lake.publish_views()
    views = lake.spark.table(lake.latest_view), lake.spark.table(lake.history_view)
    run_all_checks(history, *views).show(truncate=False)


def _run_query(args: Namespace, spark: SparkSession) -> None:
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable[[Namespace, Lake], None], *positional: str
    ):
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.add_argument(
            "--lake", required=True, help="the lake's root, a path or URI"
        )
        job_parser.add_argument(
            "--database", default="quotelake", help="for its tables and views"
        )
        layout_group = job_parser.add_argument_group(
            "locations and names, by default within the lake"
        )
        for setting in fields(LakeLayout):
            layout_group.add_argument(
                f"--{setting.name.replace('_', '-')}", default=setting.default
            )
        for argument in positional:
            job_parser.add_argument(argument)
        job_parser.set_defaults(job=handler)
        return job_parser

    per_asset_parser = add_job("per-asset", _ingest_per_asset)
    bulk_parser = add_job("bulk", _ingest_bulk)
    for subparser in (per_asset_parser, bulk_parser):
        subparser.add_argument("--assets", help="the watch list, comma-separated")
        subparser.add_argument("--base-url")
        subparser.add_argument("--search")
        subparser.add_argument("--limit", type=int, help="records per answer")
        subparser.add_argument("--offset", type=int)
        subparser.add_argument(
            "--logical-time", type=datetime.fromisoformat, default=datetime.now(UTC)
        )
        subparser.add_argument(
            "--run-id", type=int, help="by default the logical time in seconds"
        )
        subparser.add_argument(
            "--tasks", type=int, default=RestService.tasks, help="that call at once"
        )
    bulk_parser.add_argument("--pages", type=int)
    bulk_parser.add_argument(
        "--attempt", type=int, default=1, help="raise it for each rerun"
    )

    add_job("resume", _resume_runs).add_argument(
        "--since",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="logical date",
    )
    add_job("transform-raw", _transform_raw, "folder").add_argument(
        "--strict", action="store_true", help="stop if record keys clash"
    )
    stream_parser = add_job("stream", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    for subparser in (add_job("ingest-raw", _ingest_raw), stream_parser):
        subparser.add_argument("folder")
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
    add_job("set-baselines", _set_baselines)
    add_job("backfill", _backfill, "folder")
    add_job("replay-archive", _replay_archive)
    add_job("load-processed", _load_processed, "folder").add_argument(
        "--mode", choices=_LOAD_MODES, default="append"
    )
    add_job("load-refined", _load_refined, "folder")
    add_job("export-refined", _export_refined, "folder")
    add_job("unify", _merge_bulk_into_history)
    add_job("compact", _compact_history).add_argument(
        "--since", type=date.fromisoformat, help="first day"
    )
    add_job("thin", _downsample_history).add_argument(
        "--keep-days", type=int, default=maintenance.FULL_DETAIL_DAYS
    )
    add_job("compact-layers", _compact_layers).add_argument(
        "--before",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="first open day",
    )
    add_job("load-checked", _load_validated, "folder")
    add_job("check", _run_quality_checks)

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the job rejects its input or fails to fetch data."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    spark = SparkSession.getActiveSession() or build_session(
        local_cores=args.local_cores
    )
    try:
        if args.command == "query":
            _run_query(args, spark)
        else:
            layout = LakeLayout(
                *(getattr(args, setting.name) for setting in fields(LakeLayout))
            )
            args.job(args, Lake.open(spark, args.lake, args.database, layout))
    except (
        per_asset.RunRefusedError,
        bulk.RunFailedError,
        transform.ClashingKeysError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
