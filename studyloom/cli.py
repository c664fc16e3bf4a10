"""Command-line interface for running a job or listing the available jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from studyloom.connections import Connections
from studyloom.folders import scratch_scope
from studyloom.jobs import all_jobs
from studyloom.plans.transfers import registry_file_table
from studyloom.session import build_session
from studyloom.settings import DEFAULTS, Settings


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="studyloom", description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?", choices=job_names, metavar="JOB")
    parser.add_argument("--source", help="the landing zone to read")
    parser.add_argument("--target", help="the warehouse folder to publish to")
    parser.add_argument(
        "--connections", help="a TOML file that describes the APIs and databases"
    )
    parser.add_argument(
        "--catalog-schema",
        help="give loaded tables and reports lasting names in this schema",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run's time, UTC if naive (default: now)",
    )
    parser.add_argument(
        "--study-url",
        default=DEFAULTS.study_url,
        help="what precedes a registry number in links",
    )
    parser.add_argument(
        "--reuse-published",
        action="store_true",
        help="report from the tables already in the target",
    )
    parser.add_argument("--poll-seconds", type=int, help="keep a streaming job running")
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=DEFAULTS.files_per_batch,
        help="limit of a micro-batch",
    )
    parser.add_argument("--tables", nargs="+", help="full_load: load only these tables")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=tomllib.loads,
        metavar="NAME=VALUE",
        help="a job parameter, in TOML",
    )
    parser.add_argument(
        "--output",
        help="write the job's result to this new Parquet folder instead of showing it",
    )
    return parser


def _build_settings(args: argparse.Namespace, connections: Connections) -> Settings:
    return Settings(
        as_of=args.as_of,
        target=args.target,
        study_url=args.study_url,
        reuse_published=args.reuse_published,
        files_per_batch=args.files_per_batch,
        poll_seconds=args.poll_seconds,
        source_tables=connections.source_tables(),
        reporting_database=connections.reporting_database(),
        catalog_schema=args.catalog_schema,
    )


def _resolve_job_parameters(
    job: Callable, args: argparse.Namespace, connections: Connections
) -> dict[str, Any]:
    parameters = {
        name: value for assignment in args.set for name, value in assignment.items()
    }
    if args.tables:
        parameters["tables"] = args.tables
    if args.connections and "apis" in inspect.signature(job).parameters:
        parameters["apis"] = connections.apis()
    return parameters


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested job, or list the jobs if none is given."""
    jobs = {**all_jobs(), "registry_file_table": registry_file_table}
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if not args.job:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in sorted(jobs.items())
            )
        )
        return
    if not (args.source and args.target):
        parser.error("a job needs --source and --target")
    job = jobs[args.job]
    connections = (
        Connections.read(args.connections) if args.connections else Connections()
    )
    settings = _build_settings(args, connections)
    parameters = _resolve_job_parameters(job, args, connections)
    if unknown := parameters.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("studyloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result = job(spark, args.source, settings, **parameters)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(50, truncate=40)
