"""The command line: ``python -m playlog --help``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlog import plans
from playlog.execution import materialize
from playlog.functions.times import LOCAL_ZONE
from playlog.jobs import deliveries, feeds, loading, publishing
from playlog.jobs.refresh import refresh
from playlog.operators import quality
from playlog.operators.models import build_activity
from playlog.operators.requests import PERIODS
from playlog.session import build_session
from playlog.sources.inputs import read_input, stream_input
from playlog.sources.tables import Layout
from playlog.sources.warehouse import EXCLUDED_PLAYS, GENRES, PLAYS, Warehouse
from playlog.streaming import ingest, listening, monitoring

# Exit statuses. A wrong call gives 2.
EXIT_CHECKS_FAILED = 1
EXIT_INPUT_REJECTED = 3
EXIT_FEED_DOWN = 4

_PARAMETER_TYPES = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
}

# Each stream with the feeds that it follows, in the order of its arguments.
_STREAMS: dict[str, tuple[Callable[..., StreamingQuery], list[str]]] = {
    "plays": (ingest.ingest_stream, ["play_responses"]),
    "genres": (ingest.stream_genres, ["artist_responses"]),
    "saved_tracks": (ingest.stream_saved_tracks, ["library_responses"]),
    "daily_minutes": (listening.stream_daily_minutes, ["activity"]),
    "streaks": (listening.stream_streaks, ["activity"]),
    "sessions": (listening.stream_sessions, ["play_responses"]),
    "first_listens": (listening.stream_first_listens, ["play_responses", "history"]),
    "trending_artists": (listening.stream_trending_artists, ["play_responses"]),
    "lookup_matches": (
        monitoring.stream_lookup_match,
        ["play_responses", "artist_responses"],
    ),
    "feed_health": (monitoring.stream_feed_health, ["play_responses"]),
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query in :mod:`playlog.plans`, by name."""
    names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    modules = [
        import_module(f"{plans.__name__}.{name}")
        for name in sorted(names - plans.SUPPORT_MODULES)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, Layout(args.grain, args.buckets))


def _read_activity(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return build_activity(
        warehouse.read(PLAYS), warehouse.read(EXCLUDED_PLAYS), args.zone
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    given = {name: getattr(args, name) for name in args.parameters}
    result = args.function(spark, args.folder, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the base tables that the warehouse lacks from those in a folder."""
    loading.import_tables(args.folder, _open_warehouse(spark, args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load landed responses, then rebuild and check the models."""
    result = refresh(args.folder, _open_warehouse(spark, args), args.as_of, args.zone)
    return (
        EXIT_CHECKS_FAILED
        if result.checks_passed is False
        else _get_exit_code(result.rejects)
    )


def _get_exit_code(rejects: int) -> int:
    return EXIT_INPUT_REJECTED if rejects else 0


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert the waiting CSV batches into the play log."""
    waiting = read_input(spark, args.folder, "batch_files", missing_ok=True)
    return _get_exit_code(
        loading.load_play_batches(waiting, _open_warehouse(spark, args))
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert the CSV files FOLDER/<listener_id>/<YYYY-MM-DDTHH-MM-SS>.csv into the play log."""
    return _get_exit_code(
        loading.load_csv_folders(_open_warehouse(spark, args), batches=args.folder)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add missing plays from CSV files below FOLDER/<listener_id>/."""
    return _get_exit_code(
        loading.load_csv_folders(_open_warehouse(spark, args), archive=args.folder)
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete imported plays, and exclude those that repeat a polled play."""
    warehouse = _open_warehouse(spark, args)
    loading.consolidate_imports(warehouse.table(PLAYS), warehouse.table(EXCLUDED_PLAYS))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the rejected input by feed and reason."""
    report = materialize(feeds.quarantine_report(_open_warehouse(spark, args)))
    lines = report.count()
    report.orderBy("feed", "unit", "reason").show(lines, truncate=False)
    return _get_exit_code(lines)


def _alerts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write an alert for every listener's feed that is failing now."""
    warehouse = _open_warehouse(spark, args)
    status = feeds.monitor_feeds(args.folder, warehouse)
    print(
        f"{status.errors} errors, {status.warnings} warnings: {warehouse.delivered('alerts')}"
    )
    return EXIT_FEED_DOWN if status.errors else 0


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no table or output uses any more. Run it while no job is writing."""
    for folder in _open_warehouse(spark, args).unused_folders():
        print(folder)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add missing plays from a warehouse's dated archive."""
    loading.replay_archive(args.folder, _open_warehouse(spark, args))


def _exclude(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hide the folder's excluded plays from the models."""
    loading.exclude_plays(
        read_input(spark, args.folder, "excluded_plays"), _open_warehouse(spark, args)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild and check the models."""
    warehouse = _open_warehouse(spark, args)
    published = publishing.update_models(warehouse, args.as_of, args.zone)
    report = publishing.check_models(published, warehouse, args.as_of)
    report.show(report.count(), truncate=False)
    return 0 if quality.all_passed(report) else EXIT_CHECKS_FAILED


def _digest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write last week's digests and their chat messages."""
    warehouse = _open_warehouse(spark, args)
    deliveries.deliver_own_digest(warehouse, args.as_of, args.zone)
    print(warehouse.delivered("weekly_messages"))


def _playlists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the yearly playlists in batches that are ready to post."""
    warehouse = _open_warehouse(spark, args)
    utc_spans = [(date(year - 1, 12, 31), date(year + 1, 1, 1)) for year in args.years]
    plays = warehouse.table(PLAYS).read_dates(*utc_spans)
    activity = build_activity(plays, warehouse.read(EXCLUDED_PLAYS), args.zone)
    deliveries.deliver_playlists(activity, args.years, warehouse)
    print(warehouse.delivered("playlists"))


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the folder's queue of named-query requests as JSON."""
    warehouse = _open_warehouse(spark, args)
    queue = read_input(spark, args.folder, "query_requests")
    tables = warehouse.read(PLAYS), warehouse.read(GENRES)
    if args.period:
        deliveries.deliver_period_answers(
            queue, args.period, *tables, warehouse, args.zone
        )
    else:
        deliveries.deliver_answers(queue, *tables, warehouse)
    print(warehouse.delivered("answers"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one table current from the files that land in the folder."""
    warehouse = _open_warehouse(spark, args)

    def feed(name: str) -> DataFrame:
        if name == "history":
            return _read_activity(warehouse, args)
        if name == "activity":
            return build_activity(
                feed("plays"), warehouse.read(EXCLUDED_PLAYS), args.zone
            )
        return stream_input(spark, args.folder, name, args.files_per_batch)

    start, names = _STREAMS[args.table]
    start(*map(feed, names), warehouse, args.every).awaitTermination()


def _add_query_subparsers(parser: argparse.ArgumentParser) -> None:
    queries = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_named_queries().items():
        about = inspect.getdoc(function)
        query = queries.add_parser(name, help=about.splitlines()[0], description=about)
        query.add_argument("folder", help="the folder of input tables")
        query.add_argument(
            "--output", help="write Parquet to this new folder instead of showing"
        )
        parameters = inspect.signature(function).parameters.values()
        options = [p for p in list(parameters)[2:] if p.annotation in _PARAMETER_TYPES]
        for option in options:
            flag = f"--{option.name.replace('_', '-')}"
            read = _PARAMETER_TYPES[option.annotation]
            query.add_argument(
                flag, type=read, default=option.default, help="default: %(default)s"
            )
        query.set_defaults(
            run=_query, function=function, parameters=[p.name for p in options]
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playlog", description="Listening history on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_query_subparsers(
        commands.add_parser(
            "query", help="Run a ready-made query on a folder of tables."
        )
    )

    def job(
        run: Callable[..., int | None], takes_folder: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        if takes_folder:
            command.add_argument("folder", help="where the input lies")
        command.add_argument("warehouse", help="the warehouse's root folder")
        command.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="default: now",
        )
        command.add_argument(
            "--zone", default=LOCAL_ZONE, help="the listeners' time zone"
        )
        command.add_argument(
            "--grain", choices=["day", "month", "year"], default=Layout.grain
        )
        command.add_argument("--buckets", type=int, default=Layout.buckets)
        command.set_defaults(run=run)
        return command

    for run in (
        _import,
        _refresh,
        _load,
        _upsert,
        _backfill,
        _replay,
        _exclude,
        _alerts,
    ):
        job(run)
    for run in (_publish, _digest, _consolidate, _quarantine, _unused):
        job(run, takes_folder=False)
    job(_answer).add_argument(
        "--period",
        choices=PERIODS,
        action="append",
        help="use this instead of the given dates",
    )
    job(_playlists, takes_folder=False).add_argument("years", type=int, nargs="+")
    stream = job(_stream)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. It exits with 1 if checks failed, 3 on rejects and 4 if a feed is down."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlog").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0
