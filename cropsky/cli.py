"""Command-line interface: ``python -m cropsky list | import | run``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cropsky.plans import (
    agronomy,
    climate,
    grids,
    history,
    indicators,
    loads,
    models,
    quality,
    regions,
    reports,
    runs,
    steps,
    streams,
)
from cropsky.schemas import EXPORT_KEY
from cropsky.session import get_or_create_session, build_local_session
from cropsky.settings import RunSettings
from cropsky.sources.importing import import_files
from cropsky.sources.sql_tables import (
    CatalogTable,
    DatabaseTable,
    ExistingFactTable,
    filter_insertable_facts,
    rebuild_table,
)
from cropsky.sources.stored import publish
from cropsky.workspace import scratch_scope

Job = Callable[..., DataFrame]

JOB_MODULES = (
    runs,
    indicators,
    grids,
    regions,
    loads,
    quality,
    history,
    reports,
    climate,
    agronomy,
    models,
    streams,
    steps,
)


def find_jobs() -> dict[str, Job]:
    """Return the functions that require only ``spark`` and ``data_dir``, keyed by name."""

    def is_job(function: Job) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and is_job(function)
    }


def build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Convert run options to a job's keyword arguments. Unsupported options raise ``ValueError``.

    Jobs that take ``year`` or ``settings`` default to the last calendar year.
    """
    parameters = inspect.signature(job).parameters
    settings = RunSettings(**options)
    if "settings" in parameters:
        return {"settings": settings}
    arguments = dict(options)
    if "year" in parameters:
        if len(settings.target_years) != 1:
            raise ValueError(f"{job.__name__} takes exactly one year")
        arguments.pop("years", None)
        arguments["year"] = settings.target_years[0]
    unknown = sorted(arguments.keys() - parameters.keys())
    if unknown:
        raise ValueError(f"{job.__name__} does not take: {', '.join(unknown)}")
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "import":
        spark = _create_session(args)
        import_files(spark, args.data, args.grid_files, args.region_files)
    else:
        job = find_jobs()[args.job]
        options = {
            field.name: getattr(args, field.name) for field in fields(RunSettings)
        }
        try:
            arguments = build_job_arguments(
                job, {k: options[k] for k in options if options[k]}
            )
            _validate_output_args(job, args)
        except ValueError as error:
            parser.error(str(error))
        _run_job(job, arguments, args)


def _validate_output_args(job: Job, args: argparse.Namespace) -> None:
    if (args.jdbc_url or args.sql_schema) and not args.sql:
        raise ValueError(
            "say with --sql whether to append to the table or to rebuild it"
        )
    if not args.work_dir and (
        args.sql or "work_dir" in inspect.signature(job).parameters
    ):
        raise ValueError(
            f"{job.__name__} stores tables or reports, and needs --work-dir for them"
        )


@scratch_scope()
def _run_job(job: Job, arguments: dict[str, Any], args: argparse.Namespace) -> None:
    spark = _create_session(args)
    if "work_dir" in inspect.signature(job).parameters:
        arguments = {**arguments, "work_dir": args.work_dir}
    result = job(spark, args.data, **arguments)
    if args.output:
        result = publish(result, args.output)
    if args.sql:
        _load_sql_table(result, args)
    if not (args.output or args.sql):
        result.show(truncate=False)


def _load_sql_table(facts: DataFrame, args: argparse.Namespace) -> None:
    if args.jdbc_url:
        table = DatabaseTable(facts.sparkSession, args.jdbc_url, args.sql_schema)
    else:
        table = CatalogTable(facts.sparkSession, args.sql_schema)
    if args.sql == "rebuild":
        rebuild_table(table, facts, args.work_dir)
    else:
        valid_facts = filter_insertable_facts(facts, f"{args.work_dir}/overlong_rows")
        sorted_facts = valid_facts.orderBy(
            "id" if "id" in facts.columns else EXPORT_KEY
        )
        ExistingFactTable(table, args.work_dir).load(sorted_facts, replace_copies=True)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_local_session(args.local) if args.local else get_or_create_session()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    parser = argparse.ArgumentParser(
        prog="cropsky", description="Crop-weather analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs")

    setup = commands.add_parser(
        "import", parents=[common], help="set up a data folder from files"
    )
    setup.add_argument(
        "--grid-files", required=True, help="folder of NetCDF or NPZ grids"
    )
    setup.add_argument(
        "--region-files", required=True, help="folder of JSON boundaries"
    )

    run = commands.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=find_jobs(), metavar="JOB")
    run.add_argument(
        "--work-dir", help="folder of the job's own tables; reuse it to resume"
    )
    run.add_argument("--countries", nargs="+", help="default: all")
    run.add_argument(
        "--years", nargs="+", type=int, help="default: the last calendar year"
    )
    run.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    run.add_argument(
        "--longitude-rule", choices=("wrap", "abs_shift"), help="default: wrap"
    )
    run.add_argument(
        "--skip-missing", action="store_true", help="do not count missing values as 0"
    )
    run.add_argument(
        "--share-of-observed", action="store_true", help="divide by cells, not points"
    )
    run.add_argument(
        "--strict", action="store_true", help="stop at absent days or empty regions"
    )
    run.add_argument("--output", help="store the result as Parquet under this folder")
    run.add_argument(
        "--sql",
        choices=("append", "rebuild"),
        help="append the result to the SQL table weather and clean it, or drop and rebuild it",
    )
    run.add_argument("--sql-schema", help="the schema of that table")
    run.add_argument(
        "--jdbc-url", help="the database of that table; default: Spark's catalog"
    )
    return parser
