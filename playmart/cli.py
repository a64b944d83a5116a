"""The command line: ``python -m playmart <command>``, or the same through ``spark-submit``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import (
    auditing,
    cleaning,
    exchange,
    loading,
    predicting,
    replaying,
    reporting,
    tables,
)
from playmart.plans import loads, repairs
from playmart.plans.star import MODES, LoadMode
from playmart.reports import charts
from playmart.schemas import TREE_SCHEMAS
from playmart.session import build_session
from playmart.sources.jdbc import connect
from playmart.sources.pipe_csv import write_export
from playmart.streaming.loads import stream_file_tree
from playmart.streaming.runner import Schedule
from playmart.warehouse.specs import STAR_TABLES
from playmart.warehouse.store import Warehouse

TABLES = {spec.name: spec for spec in STAR_TABLES}

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        loading,
        tables,
        exchange,
        cleaning,
        auditing,
        reporting,
        replaying,
        predicting,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def reset(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Drop the five star tables and create them again, empty."""
    warehouse.reset(args.recreate_database)


def load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load folder trees of catalog and log JSON. It is safe to run again."""
    report = loads.run_etl(
        warehouse, args.songs, args.logs, _get_load_mode(args), args.strict
    )
    print(json.dumps(dataclasses.asdict(report)))


def follow(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the files that have landed since the last time, once or continuously."""
    schedule = Schedule(args.checkpoint, args.every)
    stream_file_tree(
        warehouse, args.tree, args.root, schedule, _get_load_mode(args)
    ).awaitTermination()


def repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load quarantined lines from their repairs, and take them out of the quarantine."""
    outcomes = repairs.reload_quarantine(
        warehouse, warehouse.spark.read.parquet(args.repairs)
    )
    print(json.dumps(dict(outcomes.groupBy("outcome").count().collect())))


def import_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bulk-load pipe-delimited files into a table."""
    report = loads.load_staged_files(warehouse, TABLES[args.table], args.folder)
    print(
        json.dumps(
            {"rows_added": report.rows_added, "files_refused": report.refused.count()}
        )
    )
    for refusal in report.refused.toLocalIterator():
        print(json.dumps(refusal.asDict()))


def export_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write a table to a new folder of pipe-delimited files."""
    write_export(warehouse.read(TABLES[args.table]), args.folder)


def publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the five star tables in a relational database, or add the rows that they lack."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = connect(warehouse.spark, args.url, properties)
    write = database.insert_new if args.only_new else database.publish
    for spec in STAR_TABLES:
        write(spec, warehouse.read(spec))


def compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the small files of a table."""
    warehouse.compact(TABLES[args.table])


def top_songs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the most played songs of a year."""
    chart = charts.top_songs_of_warehouse(
        warehouse, args.year, args.rows, args.matched_only
    )
    chart.show(args.rows, truncate=False)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a dataset folder, and show or store its result."""
    result = JOBS[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if args.command is job:
        job(spark or build_session(metastore=False), args)
    else:
        args.command(
            Warehouse(spark or build_session(), args.database, args.location), args
        )


def _get_load_mode(args: argparse.Namespace) -> LoadMode:
    return dataclasses.replace(MODES[args.mode], sanitize_probe=args.sanitize_probe)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart")
    commands = parser.add_subparsers(required=True, metavar="command")

    place = argparse.ArgumentParser(add_help=False)
    place.add_argument("--database", default="playmart", help="the warehouse's name")
    place.add_argument(
        "--location", help="the folder in which a new database gets its own"
    )
    mode = argparse.ArgumentParser(add_help=False)
    mode.add_argument("--mode", choices=MODES, default="bulk")
    mode.add_argument(
        "--sanitize-probe", action="store_true", help="let titles like R&B match"
    )
    table = argparse.ArgumentParser(add_help=False)
    table.add_argument("table", choices=TABLES)

    def add(command: Callable[..., None], *parents: argparse.ArgumentParser):
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        sub = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        sub.set_defaults(command=command)
        return sub

    sub = add(reset, place)
    sub.add_argument(
        "--recreate-database", action="store_true", help="drop all other tables too"
    )

    sub = add(load, place, mode)
    sub.add_argument("--songs", required=True, help="the root folder of the catalog")
    sub.add_argument("--logs", required=True, help="the root folder of the logs")
    sub.add_argument("--strict", action="store_true", help="stop at the first bad line")

    sub = add(follow, place, mode)
    sub.add_argument("tree", choices=TREE_SCHEMAS)
    sub.add_argument("root")
    sub.add_argument(
        "--checkpoint", required=True, help="a shared folder for the progress"
    )
    sub.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    add(repair, place).add_argument(
        "repairs", help="Parquet with repair_id, quarantine_id and body"
    )
    add(import_csv, place, table).add_argument("folder")
    add(export_csv, place, table).add_argument("folder")
    add(compact, place, table)

    sub = add(publish, place)
    sub.add_argument("url", help="a JDBC URL")
    sub.add_argument(
        "--only-new", action="store_true", help="keep the tables, and insert new keys"
    )
    sub.add_argument(
        "--properties", type=Path, help="a JSON file with the user, password and so on"
    )

    sub = add(top_songs, place)
    sub.add_argument("--year", type=int, required=True)
    sub.add_argument("--rows", type=int, default=10)
    sub.add_argument(
        "--matched-only", action="store_true", help="leave out unmatched plays"
    )

    sub = add(job)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {run.__doc__.splitlines()[0]}" for name, run in JOBS.items()
    )
    sub.add_argument("name", choices=JOBS, metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument("--output", help="a new folder for the result, as Parquet")
    sub.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser
