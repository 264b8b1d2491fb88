"""Command-line interface: ``python -m storymill COMMAND``.

A command exits with status 1 if a run date was stopped or rejected or a check failed, so that a scheduler
can alert on it and retry.
"""

import argparse
import dataclasses
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from storymill.models.tokens import TokenClassifier
from storymill.operators.quality import QualityError
from storymill.plans import (
    adhoc,
    daily,
    extract,
    gates,
    labelling,
    load,
    publish,
    recovery,
    stats,
    transform,
)
from storymill.plans.archive import export_whole_items
from storymill.plans.compaction import TARGET_BYTES, compact_stories
from storymill.plans.dashboard import refresh_dashboard
from storymill.plans.imports import import_batch, import_stories
from storymill.plans.mirror import (
    EXTRACTION,
    TRANSFORMATION,
    Mirror,
    mirror_snapshots,
    verify_mirror,
)
from storymill.plans.purge import purge_deleted
from storymill.plans.star import StarSchema
from storymill.queries import catalog, get_date_parameter
from storymill.session import get_session
from storymill.settings import Settings
from storymill.sources.array_files import read_array_files
from storymill.sources.database import Database
from storymill.sources.inputs import read_input, stream_input
from storymill.sources.snapshots import DatedFolder
from storymill.sources.tables import ConstraintViolationError
from storymill.sources.warehouse import Warehouse
from storymill.streaming import JOBS

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


class JobFailed(Exception):
    """Raised when a command fails or only partially completes."""


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = _pair(text)
    names = [field.name for field in dataclasses.fields(Settings)]
    if name not in names:
        raise argparse.ArgumentTypeError(f"{name!r} is none of {', '.join(names)}")
    return name, getattr(Settings(**{name: json.loads(value)}), name)


_KEY_VALUE_OPTIONS = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
_ARGUMENTS = {
    "--root": {"required": True, "help": "path or URI of the warehouse"},
    "--input": {
        "required": True,
        "help": "folder of input tables, one NAME.parquet each, or a warehouse",
    },
    "--import-from": {
        "help": "folder whose stories and daily_stats tables are copied in"
    },
    "--item-fields": {
        "help": "further item fields to read as columns, such as 'parent BIGINT, parts ARRAY<BIGINT>'"
    },
    "--date": {
        "required": True,
        "type": dt.date.fromisoformat,
        "help": "the date to work on, YYYY-MM-DD",
    },
    "--until": {
        "type": dt.date.fromisoformat,
        "help": "also work on the dates after it, up to this one",
    },
    "--day": {
        "type": dt.date.fromisoformat,
        "help": "required by the queries that depend on a day",
    },
    "--mirror": {"help": "path or URI for a second copy of the raw snapshots"},
    "--to": {"required": True, "help": "path or URI of the mirror of these snapshots"},
    "--loaded-on": {
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "metavar": "DATE",
        "help": "take only the stories that these run dates loaded",
    },
    "--from": {
        "required": True,
        "dest": "source",
        "help": "Parquet file or folder with the columns of a story",
    },
    "--target-mb": {
        "type": int,
        "default": TARGET_BYTES >> 20,
        "help": "the size that merged files should have",
    },
    "--files": {
        "required": True,
        "help": "folder of JSON array files, in one sub-folder per run date",
    },
    "--set": {
        **_KEY_VALUE_OPTIONS,
        "type": _parse_setting,
        "help": "change a limit or threshold; the value is JSON",
    },
    "--param": {**_KEY_VALUE_OPTIONS, "type": _pair, "help": "bind :NAME in the SQL"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--properties": {
        "type": argparse.FileType(),
        "help": "JSON file of connection properties",
    },
    "--model": {"required": True, "help": "folder of the sentiment model"},
    "--min-accuracy": {
        "type": float,
        "default": 0.7,
        "help": "keep no model that does worse on held-out labels",
    },
    "--landing": {
        "required": True,
        "help": "folder with one sub-folder of landing files per input table",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--max-files": {
        "type": int,
        "help": "take at most this many new files of a table into one batch",
    },
    "stage": {"choices": ["raw", "curated", "load"]},
    "snapshots": {"choices": ["raw", "curated"]},
    "sql": {"help": "a query over stories and daily_stats"},
    "job": {"choices": list(JOBS)},
    "query": {
        "choices": list(catalog()),
        "metavar": "QUERY",
        "help": "one of the names that 'queries' lists",
    },
}
_DATE_ARGUMENTS = ("--date", "--until")

Command = Callable[[argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("init", "--root", "--import-from", "--item-fields")
def _init_tables(args: argparse.Namespace) -> None:
    """Create the stories and daily_stats tables if they do not exist."""
    warehouse = _open_warehouse(args)
    load.create_tables(warehouse)
    if args.item_fields:
        warehouse.add_item_fields(StructType.fromDDL(args.item_fields))
    if args.import_from:
        import_stories(
            warehouse, read_input(warehouse.spark, args.import_from, "stories")
        )
        warehouse.daily_stats.upsert(
            read_input(warehouse.spark, args.import_from, "daily_stats")
        )


@_register_command("daily", "--input", "--root", *_DATE_ARGUMENTS, "--mirror", "--set")
def _run_daily_job(args: argparse.Namespace) -> None:
    """Run the daily pipeline end to end, from landed API responses to the warehouse tables."""
    run = daily.DailyRun(
        _open_warehouse(args),
        *_read_responses(args),
        _get_date_range(args),
        mirror=_get_mirror(args),
        settings=_build_settings(args),
    )
    _raise_if_stopped(run.run())


@_register_command("backlog", "--root", *_DATE_ARGUMENTS, "--set")
def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill from existing raw snapshots: validate, curate, load and aggregate them."""
    _raise_if_stopped(
        daily.replay_backlog(
            _open_warehouse(args),
            args.date,
            args.until or args.date,
            settings=_build_settings(args),
        )
    )


@_register_command(
    "extract", "--input", "--root", *_DATE_ARGUMENTS, "--mirror", "--set"
)
def _extract(args: argparse.Namespace) -> None:
    """Write raw snapshots from landed API responses, reusing existing valid snapshots."""
    results = extract.extract(
        _open_warehouse(args),
        *_read_responses(args),
        _get_date_range(args),
        mirror=_get_mirror(args),
        settings=_build_settings(args),
    )
    print(*results, sep="\n")
    _raise_for_dates(
        "too few stories",
        [result.run_date for result in results if result.action == extract.FAILED],
    )


@_register_command("adopt", "--files", "--root")
def _import_raw_snapshots(args: argparse.Namespace) -> None:
    """Import external JSON array files as the raw snapshots for their run dates."""
    _open_warehouse(args).raw.adopt(read_array_files(get_session(), args.files))


@_register_command("mirror", "snapshots", "--root", *_DATE_ARGUMENTS, "--to")
def _back_up(args: argparse.Namespace) -> None:
    """Copy raw or curated snapshots to a mirror."""
    snapshots, mirror = _get_folder_and_mirror(args)
    if not mirror_snapshots(snapshots, _get_date_range(args), mirror):
        _raise_for_dates("no backup", _get_date_range(args))


@_register_command("verify-mirror", "snapshots", "--root", *_DATE_ARGUMENTS, "--to")
def _verify_mirror(args: argparse.Namespace) -> None:
    """Compare checksums to verify that a mirror matches the current snapshots."""
    results = sorted(
        verify_mirror(*_get_folder_and_mirror(args), _get_date_range(args)).collect()
    )
    print(*results, sep="\n")
    _raise_for_dates(
        "not current",
        [result.run_date for result in results if result.status != "current"],
    )


@_register_command("curate", "--root", *_DATE_ARGUMENTS)
def _curate(args: argparse.Namespace) -> None:
    """Transform raw snapshots into curated Parquet snapshots."""
    transform.write_curated(_open_warehouse(args), _get_date_range(args))


@_register_command("export", "--root", *_DATE_ARGUMENTS)
def _export_csv(args: argparse.Namespace) -> None:
    """Export raw snapshots as CSV, with all raw and derived columns."""
    transform.export_csv(_open_warehouse(args), _get_date_range(args))


@_register_command("export-whole", "--root", *_DATE_ARGUMENTS)
def _export_all_fields(args: argparse.Namespace) -> None:
    """Export raw snapshots as CSV, with one column per item field, including fields not in the schema."""
    warehouse = _open_warehouse(args)
    export_whole_items(warehouse, warehouse.raw.read_whole(_get_date_range(args)))


@_register_command("check", "stage", "--root", *_DATE_ARGUMENTS, "--set")
def _run_quality_check(args: argparse.Namespace) -> None:
    """Run the data quality gate for one stage and save its report."""
    gate = {
        "raw": gates.check_raw,
        "curated": gates.check_curated,
        "load": gates.check_stories,
    }[args.stage]
    report = gate(_open_warehouse(args), _get_date_range(args), _build_settings(args))
    _show(report.frame(get_session()))
    report.enforce()


@_register_command("load", "--root", *_DATE_ARGUMENTS)
def _load(args: argparse.Namespace) -> None:
    """Insert new stories from curated snapshots."""
    results = load.load_snapshots(_open_warehouse(args), _get_date_range(args))
    print(*results, sep="\n")
    _raise_for_dates(
        "refused", [result.run_date for result in results if result.refused]
    )


@_register_command("upsert", "--root", *_DATE_ARGUMENTS)
def _upsert(args: argparse.Namespace) -> None:
    """Upsert the latest version of each story from curated snapshots into the stories table."""
    warehouse = _open_warehouse(args)
    _show(
        load.upsert_latest(warehouse, warehouse.curated.read(_get_date_range(args)))
        .groupBy("change")
        .count()
    )


@_register_command("import", "--from", "--root")
def _import_stories(args: argparse.Namespace) -> None:
    """Import stories, rejecting the entire batch on any null, duplicate or existing id or invalid value."""
    print(import_batch(_open_warehouse(args), get_session().read.parquet(args.source)))


@_register_command("compact", "--root", "--target-mb", "--loaded-on")
def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the stories table."""
    print(
        "folders rewritten:",
        compact_stories(
            _open_warehouse(args).stories, args.target_mb << 20, args.loaded_on
        ),
    )


@_register_command("purge", "--root")
def _purge(args: argparse.Namespace) -> None:
    """Purge stories that were deleted upstream and update the affected daily statistics."""
    print(purge_deleted(_open_warehouse(args)))


@_register_command("star", "--root", *_DATE_ARGUMENTS)
def _load_star_schema(args: argparse.Namespace) -> None:
    """Load raw snapshots into the fact table and its author and domain dimensions."""
    StarSchema(_open_warehouse(args)).add(_get_date_range(args))


@_register_command("refresh-stats", "--root", *_DATE_ARGUMENTS)
def _refresh_stats(args: argparse.Namespace) -> None:
    """Recompute daily statistics for the given posting dates."""
    _show(
        stats.refresh_days(_open_warehouse(args), _get_date_range(args)).orderBy(
            "stat_date"
        )
    )


@_register_command("repair-stats", "--root", *_DATE_ARGUMENTS)
def _repair_stats(args: argparse.Namespace) -> None:
    """Recompute daily statistics for every posting date that received stories on the given run dates."""
    print(
        "recomputed:",
        *stats.repair_late_days(_open_warehouse(args), _get_date_range(args)),
    )


@_register_command("authors", "--root", *_DATE_ARGUMENTS, "--output")
def _estimate_author_counts(args: argparse.Namespace) -> None:
    """Store author sketches for the given posting dates and estimate daily, weekly and cumulative author counts."""
    estimates = stats.refresh_author_counts(
        _open_warehouse(args), _get_date_range(args)
    )
    _write_or_show(estimates.orderBy("stat_date", ascending=False), args.output)


@_register_command("repair-raw", "--root", *_DATE_ARGUMENTS)
def _repair_raw(args: argparse.Namespace) -> None:
    """Rewrite raw snapshots that contain null or duplicate ids."""
    print(*recovery.repair_raw(_open_warehouse(args), _get_date_range(args)), sep="\n")


@_register_command("restore", "--files", "--root")
def _restore(args: argparse.Namespace) -> None:
    """Rebuild the stories table from backed-up JSON array files."""
    recovery.restore_stories(
        _open_warehouse(args), read_array_files(get_session(), args.files)
    )


@_register_command("publish", "--root", "--url", "--properties", "--loaded-on")
def _publish(args: argparse.Namespace) -> None:
    """Insert missing stories and upsert daily statistics into a relational database."""
    publish.publish_warehouse(
        _open_warehouse(args), _get_database(args), args.loaded_on
    )


@_register_command("import-database", "--root", "--url", "--properties")
def _import_database(args: argparse.Namespace) -> None:
    """Import the stories and daily_stats tables from a relational database."""
    publish.import_database(_open_warehouse(args), _get_database(args))


@_register_command("dashboard", "--root", "--output")
def _build_dashboard(args: argparse.Namespace) -> None:
    """Compute the six dashboard panels."""
    for name, panel in refresh_dashboard(*_read_tables(args))._asdict().items():
        print(name)
        _write_or_show(panel, args.output and f"{args.output}/{name}")


@_register_command("sql", "sql", "--root", "--param", "--output")
def _run_sql(args: argparse.Namespace) -> None:
    """Run SQL over the stories and daily_stats tables."""
    _write_or_show(
        adhoc.run_sql(*_read_tables(args), args.sql, dict(args.param)), args.output
    )


@_register_command("train-sentiment", "--input", "--root", "--model", "--min-accuracy")
def _train_sentiment(args: argparse.Namespace) -> None:
    """Train a title sentiment model on the title_labels input and save it if it meets the accuracy threshold."""
    labels = read_input(get_session(), args.input, "title_labels")
    model, accuracy = labelling.train_sentiment(
        _open_warehouse(args).stories.read(), labels
    )
    if accuracy is None or accuracy < args.min_accuracy:
        raise JobFailed(
            f"the model is not kept, as its accuracy on the held-out labels is {accuracy}"
        )
    model.save(args.model)


@_register_command("label", "--root", *_DATE_ARGUMENTS, "--model")
def _label_sentiment(args: argparse.Namespace) -> None:
    """Predict and store sentiment labels for stories loaded on the given run dates."""
    labelling.label_stories(
        _open_warehouse(args), TokenClassifier.load(args.model), _get_date_range(args)
    )


@_register_command("stream", "job", "--landing", "--root", "--interval", "--max-files")
def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = JOBS[args.job](_open_warehouse(args), args.interval)
    sources = (
        stream_input(get_session(), f"{args.landing}/{name}", name, args.max_files)
        for name in job.inputs
    )
    job.start(*sources).awaitTermination()


@_register_command("stream-result", "job", "--root", "--output")
def _output_stream_result(args: argparse.Namespace) -> None:
    """Show or write the current result of a streaming job."""
    _write_or_show(JOBS[args.job](_open_warehouse(args)).result(), args.output)


@_register_command("query", "query", "--input", "--day", "--output")
def _run_query(args: argparse.Namespace) -> None:
    """Run a predefined query against a warehouse or a directory of input tables."""
    query = catalog()[args.query]
    if bool(args.day) != bool(get_date_parameter(query)):
        raise JobFailed(f"{args.query} {'takes no' if args.day else 'needs a'} --day")
    query_kwargs = {get_date_parameter(query): args.day} if args.day else {}
    _write_or_show(query(get_session(), args.input, **query_kwargs), args.output)


@_register_command("queries")
def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in catalog().items():
        print(f"{name:27}{query.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="storymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if getattr(args, "until", None) and args.until < args.date:
        parser.error("--until lies before --date")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        JobFailed,
        QualityError,
        ConstraintViolationError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(get_session(), args.root)


def _read_tables(args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    warehouse = _open_warehouse(args)
    return warehouse.stories.read(), warehouse.daily_stats.read()


def _read_responses(args: argparse.Namespace) -> list[DataFrame]:
    return [
        read_input(get_session(), args.input, name)
        for name in ("feed_responses", "item_responses")
    ]


def _get_date_range(args: argparse.Namespace) -> list[dt.date]:
    num_days = ((args.until or args.date) - args.date).days + 1
    return [args.date + dt.timedelta(days=offset) for offset in range(num_days)]


def _get_mirror(args: argparse.Namespace) -> Mirror | None:
    return Mirror.now(args.mirror) if args.mirror else None


def _get_folder_and_mirror(args: argparse.Namespace) -> tuple[DatedFolder, Mirror]:
    if args.snapshots == "raw":
        return _open_warehouse(args).raw, Mirror.now(args.to, EXTRACTION)
    return _open_warehouse(args).curated, Mirror.now(args.to, TRANSFORMATION)


def _get_database(args: argparse.Namespace) -> Database:
    return Database(
        get_session(), args.url, json.load(args.properties) if args.properties else {}
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(**dict(args.set))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _raise_if_stopped(outcomes: DataFrame) -> None:
    _show(outcomes)
    _raise_for_dates(
        "stopped", [row.run_date for row in outcomes.collect() if row.stopped_at]
    )


def _raise_for_dates(reason: str, run_dates: Sequence[dt.date]) -> None:
    if run_dates:
        raise JobFailed(f"{reason}: {', '.join(map(str, run_dates))}")
