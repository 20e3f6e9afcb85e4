"""Harvest, flatten, summarise and explore scholarly works. Each command is one Spark application."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citelake.operators.harvest import (
    PUBLISHED_SINCE,
    SCHEDULED_LIMIT,
    SCHEDULED_SEARCHES,
)
from citelake.operators.selections import Selection, create_selection_table
from citelake.plans import (
    archive,
    dashboard,
    extract,
    incremental_marts,
    ingest,
    merge,
    repair,
    retention,
)
from citelake.plans.export import export
from citelake.plans.publish import PUBLISHED_TABLES, publish
from citelake.plans.refresh import refresh
from citelake.plans.runs import Run
from citelake.queries.catalog import queries_by_name
from citelake.schemas import LANDED_WORKS_SCHEMA, SELECTIONS_SCHEMA
from citelake.session import start_session
from citelake.sources.commits import CommitLog
from citelake.sources.imports import read_snapshot, read_unordered_flat
from citelake.sources.inputs import read_input, read_inputs
from citelake.sources.lake import Lake
from citelake.streaming import alerts, monitoring, trends, works
from citelake.streaming.ingest import catch_up, ingest_copies, watch_landing
from citelake.streaming.runner import ParquetFeed

NO_DATA = "no data"

_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "flat": ingest_copies,
    "trends": trends.maintain_trends,
    "citations": works.track_citations,
    "top-works": works.maintain_top_works,
    "daily-counts": monitoring.maintain_daily_counts,
    "streaks": monitoring.maintain_streaks,
}

_OPTIONS = {
    "--lake": dict(required=True, help="the root folder of the lake"),
    "--data": dict(required=True, help="the folder of the input tables"),
    "--snapshot": dict(
        help="a folder of JSON Lines to use as the corpus, in place of the input table"
    ),
    "--source": dict(required=True, help="the Parquet file or folder to read"),
    "--load-id": dict(
        required=True, help="a name for this load; a name that is known adds nothing"
    ),
    "--run": dict(
        type=Run.from_id,
        help="the id of the run to resume, such as 20260701_020000_00c0ffee",
    ),
    "--searches": dict(
        nargs="+", default=SCHEDULED_SEARCHES, help="the concepts to search for"
    ),
    "--limit": dict(
        type=int, default=SCHEDULED_LIMIT, help="the most works in one batch"
    ),
    "--since": dict(
        type=date.fromisoformat,
        default=PUBLISHED_SINCE,
        help="the earliest publication date",
    ),
    "--tables": dict(
        nargs="+",
        choices=PUBLISHED_TABLES,
        default=PUBLISHED_TABLES,
        help="the tables to replace",
    ),
    "--selections": dict(
        help="a Parquet table of selections, in place of the single one given by the filters"
    ),
    "--domain": dict(help="keep this domain"),
    "--topic": dict(help="keep this topic"),
    "--year-from": dict(type=int, help="the first year to keep"),
    "--year-to": dict(type=int, help="the last year to keep"),
    "--institutions": dict(
        nargs="+", help="keep the authorships at these institutions"
    ),
    "--every": dict(
        help="go on running, and look for files at this interval, such as '5 minutes'"
    ),
    "--publish": dict(
        action="store_true",
        help="publish the marts and the master table after each delivery",
    ),
    "--free-replaced": dict(
        action="store_true",
        help="remove the versions that this run wrote and has replaced",
    ),
    "--target": dict(
        required=True,
        help="the folder to export to; it must not hold an earlier export",
    ),
    "table": dict(help="a table of the lake, such as top_authors or dashboard_panels"),
    "--output": dict(
        help="a new folder for the whole result; without it the first rows are shown"
    ),
    "stream": dict(choices=list(_STREAMS), help="the table to keep current"),
    "name": dict(
        choices=list(queries_by_name()), metavar="NAME", help="one of: %(choices)s"
    ),
}


def _run_from_args(args: Namespace) -> Run:
    run = args.run or Run()
    print(f"run {run.id}")
    return run


def _load_corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_snapshot(spark, args.snapshot)
        if args.snapshot
        else read_input(spark, args.data, "work_corpus")
    )


def _load_selections(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.selections:
        return spark.read.schema(SELECTIONS_SCHEMA).parquet(args.selections)
    selection = Selection(
        1, args.domain, args.topic, args.year_from, args.year_to, args.institutions
    )
    return create_selection_table(spark, selection)


def _harvest(spark: SparkSession, args: Namespace) -> None:
    """Land the most cited recent works of each search."""
    inputs = read_input(spark, args.data, "concept_catalog"), _load_corpus(spark, args)
    lake = Lake(spark, args.lake)
    print(
        extract.harvest_searches(
            lake, *inputs, _run_from_args(args), args.searches, args.limit, args.since
        )
    )


def _harvest_requests(spark: SparkSession, args: Namespace) -> None:
    """Land a batch for each of the users' requests."""
    inputs = *read_inputs(
        spark, args.data, "harvest_requests", "concept_catalog"
    ), _load_corpus(spark, args)
    unmatched_count = extract.harvest_requests(
        Lake(spark, args.lake), *inputs, _run_from_args(args), args.since
    )
    print(f"{unmatched_count} requests match no concept")


def _land_pages(spark: SparkSession, args: Namespace) -> None:
    """Land the recorded pages as one batch per fetch."""
    pages = read_input(spark, args.data, "api_pages")
    print(
        f"{extract.land_pages(Lake(spark, args.lake), pages, _run_from_args(args), args.limit)} fetches were cut short"
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Report the landed files that cannot be ingested."""
    print(f"{ingest.validate_landing(Lake(spark, args.lake))} files must be skipped")


def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the flat table from everything that was landed."""
    print(ingest.rebuild_from_landing(Lake(spark, args.lake)))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Add newly landed files, packs and batches to the flat table."""

    def after_micro_batch(lake: Lake) -> None:
        # Clean up before publishing, so the version about to be replaced stays readable for one more micro-batch.
        if args.free_replaced:
            retention.delete_unused_folders(lake)
        if args.publish:
            publish(lake)

    if args.every:
        watch_landing(
            Lake(spark, args.lake), args.every, after_micro_batch
        ).awaitTermination()
    else:
        catch_up(Lake(spark, args.lake), after_micro_batch)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a folder to which landed works are added."""
    landed_works = ParquetFeed(spark, args.source, LANDED_WORKS_SCHEMA).watch()
    _STREAMS[args.stream](
        Lake(spark, args.lake), landed_works, args.every
    ).awaitTermination()


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Record an alert for each new work that a selection keeps, from a folder to which landed works are added."""
    landed_works = ParquetFeed(spark, args.source, LANDED_WORKS_SCHEMA).watch()
    alerts.raise_alerts(
        Lake(spark, args.lake), landed_works, _load_selections(spark, args), args.every
    ).awaitTermination()


def _merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of landed works into the table of current works, the flat table and three of the marts."""
    lake = Lake(spark, args.lake)
    landed_works = spark.read.schema(LANDED_WORKS_SCHEMA).parquet(args.source)
    merge.upsert_works(lake, landed_works, args.load_id)
    incremental_marts.add_copies(lake, landed_works, args.load_id)


def _import_flat(spark: SparkSession, args: Namespace) -> None:
    """Replace the flat table by one that another tool wrote."""
    print(
        f"{Lake(spark, args.lake).flat.replace(read_unordered_flat(spark, args.source))} rows saved"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Add the landed files and the parsed batches to the raw archive."""
    print(
        archive.compact(
            Lake(spark, args.lake), read_input(spark, args.data, "landed_works")
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts and the master table from the flat table."""
    print(publish(Lake(spark, args.lake), args.tables) or NO_DATA)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """The daily run: harvest, flatten and publish."""
    inputs = read_input(spark, args.data, "concept_catalog"), _load_corpus(spark, args)
    print(
        refresh(
            Lake(spark, args.lake),
            *inputs,
            _run_from_args(args),
            args.searches,
            args.limit,
            args.since,
        )
    )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Bring the master table up to the corpus."""
    print(merge.sync_master(Lake(spark, args.lake), _load_corpus(spark, args)))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Add the corpus works that no harvest has found, and publish."""
    print(repair.backfill(Lake(spark, args.lake), _load_corpus(spark, args), Run()))


def _recover_ids(spark: SparkSession, args: Namespace) -> None:
    """Fill in missing work ids of the flat table from the corpus."""
    print(repair.recover_ids(Lake(spark, args.lake), _load_corpus(spark, args)))


def _locate_table(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet folders that hold the current version of a table."""
    current = CommitLog(spark, Lake(spark, args.lake).path(args.table)).current()
    print("\n".join(entry.folder for entry in current) or NO_DATA)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the marts and the master table as plain Parquet for other tools, and print their locations."""
    manifest = export(Lake(spark, args.lake), args.target)
    if manifest is None:
        print(NO_DATA)
    else:
        manifest.drop("column_names").show(truncate=False)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of replaced versions and abandoned writes, which can be deleted."""
    for folder in retention.find_unused_folders(Lake(spark, args.lake)):
        print(folder)


def _show_filter_options(spark: SparkSession, args: Namespace) -> None:
    """Show what the dashboard's filters offer."""
    choices = dashboard.MasterView(Lake(spark, args.lake)).choices(args.domain)
    if choices is None:
        print(NO_DATA)
        return
    for filter_options in (
        choices.domains,
        choices.topics,
        choices.years,
        choices.institutions,
    ):
        filter_options.show(_MAX_DISPLAY_ROWS, truncate=False)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store and show the dashboard page of one selection or of many."""
    lake = Lake(spark, args.lake)
    if dashboard.write_report(lake, _load_selections(spark, args)):
        dashboard.panels_table(lake).read().orderBy(
            "selection_id", "panel", "place"
        ).show(_MAX_DISPLAY_ROWS, truncate=60)
    else:
        print(NO_DATA)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on the input tables."""
    result = queries_by_name()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


_FILTERS = "--selections --domain --topic --year-from --year-to --institutions"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "refresh": (_refresh, "--lake --data --snapshot --run --searches --limit --since"),
    "harvest": (_harvest, "--lake --data --snapshot --run --searches --limit --since"),
    "harvest-requests": (_harvest_requests, "--lake --data --snapshot --run --since"),
    "land-pages": (_land_pages, "--lake --data --run --limit"),
    "validate": (_validate, "--lake"),
    "flatten": (_flatten, "--lake"),
    "import-flat": (_import_flat, "--lake --source"),
    "publish": (_publish, "--lake --tables"),
    "choices": (_show_filter_options, "--lake --domain"),
    "dashboard": (_dashboard, f"--lake {_FILTERS}"),
    "compact": (_compact, "--lake --data"),
    "sync": (_sync, "--lake --data --snapshot"),
    "add-load": (_merge_load, "--lake --source --load-id"),
    "backfill": (_backfill, "--lake --data --snapshot"),
    "recover-ids": (_recover_ids, "--lake --data --snapshot"),
    "locate": (_locate_table, "table --lake"),
    "export": (_export, "--lake --target"),
    "unused": (_list_unused_folders, "--lake"),
    "watch": (_watch, "--lake --every --publish --free-replaced"),
    "stream": (_stream, "stream --lake --source --every"),
    "alert": (_alert, f"--lake --source --every {_FILTERS}"),
    "query": (_query, "name --data --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="citelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.job(start_session(), args)
