"""Run a single job against a data directory and a warehouse. Scheduling is left to an external scheduler."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from watchloom.embeddings import backlog, inventory
from watchloom.features import event_counts, exact_metrics, user_facts
from watchloom.functions.times import date_range, midnight, now
from watchloom.plans import (
    content_run,
    embedding_run,
    feature_refresh,
    nightly,
    serving_run,
)
from watchloom.serving import charts
from watchloom.session import build_session
from watchloom.sources.events import append_partitioned_by_day
from watchloom.sources.folders import list_files
from watchloom.sources.inputs import (
    EVENT_LOG,
    USER_SHARDS,
    VIDEO_EMBEDDINGS,
    VIDEO_OBJECTS,
)
from watchloom.storage.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "features",
    "plans",
    "embeddings",
    "audits",
    "serving",
    "engagement",
    "models",
    "streaming",
)

# Maps each job module in ``watchloom.streaming`` to its input source.
_STREAMS = {
    "relation": EVENT_LOG,
    "feature_refresh": EVENT_LOG,
    "event_counts": EVENT_LOG,
    "video_windows": EVENT_LOG,
    "redeliveries": EVENT_LOG,
    "like_attribution": EVENT_LOG,
    "region_leaders": EVENT_LOG,
    "user_facts": USER_SHARDS,
    "embedding": VIDEO_OBJECTS,
    "video_index": VIDEO_EMBEDDINGS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        resolve_name(f"watchloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or merge the five feature tables."""
    feature_refresh.run(
        _open_warehouse(spark, options), options.data, rebuild=options.rebuild
    ).show(truncate=False)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay the midnight feature refreshes for a date range."""
    run_times = map(midnight, date_range(options.first, options.last))
    feature_refresh.replay(
        _open_warehouse(spark, options), EVENT_LOG.read(spark, options.data), run_times
    )


def _nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh user facts, event counts and the popularity rankings."""
    nightly.run(
        _open_warehouse(spark, options), options.data, options.as_of, options.exports
    ).show(truncate=False)


def _exact_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the exact user metrics, which always match a full rebuild."""
    exact_metrics.refresh(
        _open_warehouse(spark, options), EVENT_LOG.read(spark, options.data)
    )


def _late_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute event counts for the dates affected by recently received rows."""
    events = EVENT_LOG.read(spark, options.data)
    event_counts.backfill(_open_warehouse(spark, options), events, options.since).show(
        truncate=False
    )


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the weekly chart for a date range."""
    events = EVENT_LOG.read(spark, options.data)
    charts.backfill_history(
        _open_warehouse(spark, options), events, options.first, options.last
    )


def _embed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Embed new objects and update the video index."""
    warehouse = _open_warehouse(spark, options)
    objects = VIDEO_OBJECTS.read(spark, options.data)
    backlog.start_from_input(warehouse, options.data)
    if options.drain:
        embedding_run.drain_backlog(warehouse, objects, options.model, options.cap)
    if options.replaced:
        embedding_run.embed_replaced(warehouse, objects, options.model)
    else:
        embedding_run.embed_and_index(warehouse, objects, options.model, options.cap)


def _content(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the cells, the projection and the cold-start model."""
    warehouse = _open_warehouse(spark, options)
    backlog.start_from_input(warehouse, options.data)
    content_run.run(warehouse, VIDEO_OBJECTS.read(spark, options.data))


def _serving(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the serving rows and the feeds."""
    warehouse = _open_warehouse(spark, options)
    backlog.start_from_input(warehouse, options.data)
    serving_run.run(warehouse, options.data, options.as_of)


def _fit_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the feed weights on historical candidate outcomes. Later serving runs use these weights."""
    warehouse = _open_warehouse(spark, options)
    backlog.start_from_input(warehouse, options.data)
    serving_run.fit_weights(warehouse, options.data, options.as_of)


def _scan_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Scan the video store at --data and write its object table."""
    inventory.scan(_open_warehouse(spark, options), options.data).show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job."""
    warehouse = _open_warehouse(spark, options)
    kwargs = {}
    if options.job == "region_leaders":
        kwargs["facts"] = user_facts.table(warehouse).read()
    if options.job == "embedding":
        if options.model is None:
            raise SystemExit("the embedding stream needs --model")
        backlog.start_from_input(warehouse, options.data)
        kwargs["model"] = options.model
    start = resolve_name(f"watchloom.streaming.{options.job}:start")
    start(
        warehouse,
        _STREAMS[options.job].stream(spark, options.data),
        every=options.every,
        **kwargs,
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows or write the full result."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )


def _list_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recursively list the files in a directory with their sizes."""
    _write_or_show(list_files(spark, options.data), options.output)


def _file_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a batch of events to the log, partitioned by day so that other jobs can prune partitions."""
    append_partitioned_by_day(
        spark.read.schema(EVENT_LOG.schema).parquet(options.delivery), options.data
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, lock_wait=timedelta(minutes=options.wait)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="the folder with the inputs"
        )
        if uses_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder with the stored tables"
            )
            subparser.add_argument(
                "--wait",
                type=float,
                default=10,
                help="minutes to wait for another run's lock",
            )
        return subparser

    add_command("features", _features).add_argument(
        "--rebuild", action="store_true", help="build instead of merging"
    )
    add_command("exact-metrics", _exact_metrics)
    add_command("content", _content)
    add_command("scan-store", _scan_store)
    add_command("fit-feed", _fit_feed).add_argument(
        "--as-of", type=_utc_time, required=True, help="a past time"
    )
    add_command("file-events", _file_events, uses_warehouse=False).add_argument(
        "--delivery", required=True, help="Parquet files"
    )
    add_command("late-counts", _late_counts).add_argument(
        "--since", type=_utc_time, required=True, help="an arrival time"
    )
    nightly_cmd = add_command("nightly", _nightly)
    nightly_cmd.add_argument(
        "--exports", help="read users from the users_yyyymmdd folders here"
    )
    for cmd in (nightly_cmd, add_command("serving", _serving)):
        cmd.add_argument(
            "--as-of", type=_utc_time, default=now(), help="by default, now"
        )
    for cmd in (add_command("replay", _replay), add_command("history", _history)):
        cmd.add_argument(
            "--first", type=date.fromisoformat, required=True, help="the first date"
        )
        cmd.add_argument(
            "--last",
            type=date.fromisoformat,
            required=True,
            help="the last date, included",
        )

    embed_cmd = add_command("embed", _embed)
    stream_cmd = add_command("stream", _stream)
    embed_cmd.add_argument(
        "--model",
        type=resolve_name,
        required=True,
        help="the video model, as module:name",
    )
    embed_cmd.add_argument(
        "--cap", type=int, default=backlog.RUN_CAP, help="the most objects in one run"
    )
    embed_cmd.add_argument(
        "--drain", action="store_true", help="repeat until no object is left"
    )
    embed_cmd.add_argument(
        "--replaced",
        action="store_true",
        help="embed replaced files again instead of new ones",
    )
    stream_cmd.add_argument("job", choices=_STREAMS)
    stream_cmd.add_argument(
        "--model",
        type=resolve_name,
        help="for the embedding job: the video model, as module:name",
    )
    stream_cmd.add_argument(
        "--every",
        help="an interval such as '15 minutes'; by default the job ends once caught up",
    )

    query_cmd = add_command("query", _query, uses_warehouse=False)
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    for report_cmd in (
        query_cmd,
        add_command("list-files", _list_files, uses_warehouse=False),
    ):
        report_cmd.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
    return parser


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
