"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from modelvane.monitor import commands as monitor_commands
from modelvane.plans import Job, all_jobs, get_module_jobs
from modelvane.session import build_session
from modelvane.sources.catalog import dropping_trials

EXIT_CONDITION_MET = 3


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    program: str = "modelvane",
    purpose: str = "Monitor a model's inference log.",
) -> int:
    """Run the CLI and return its exit code. `jobs` defaults to the monitoring jobs."""
    jobs = jobs or all_jobs() | get_module_jobs(monitor_commands)
    parser = _build_parser(list(jobs), program, purpose)
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    job = jobs[options.job]
    if options.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *(f"  {param}" for param in _get_job_parameters(job).values()),
            sep="\n",
        )
        return 0
    n_data_dirs = (
        len(inspect.signature(job).parameters) - len(_get_job_parameters(job)) - 1
    )
    data_dirs = options.inputs[:n_data_dirs]
    assignments = options.inputs[n_data_dirs:]
    try:
        settings = dict(_parse_setting(job, assignment) for assignment in assignments)
        inspect.signature(job).bind(None, *data_dirs, **settings)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))
    with dropping_trials():
        return _run(lambda spark: job(spark, *data_dirs, **settings), options)


def _build_parser(
    job_names: Sequence[str], program: str, purpose: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its settings"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "inputs",
        nargs="*",
        metavar="[DATA_DIR] NAME=VALUE",
        help="the folder of the input tables or catalog:SCHEMA, if the job reads any; then its settings, "
        "text as it is and anything else as JSON",
    )
    run_parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result as Parquet to this new folder",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )
    run_parser.add_argument(
        "--fail-if",
        metavar="SQL",
        help=f"exit with {EXIT_CONDITION_MET} if a row meets this condition",
    )
    run_parser.add_argument(
        "--master", help="where Spark runs; by default as Spark's own settings say"
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    params = inspect.signature(job, eval_str=True).parameters
    return {
        name: param
        for name, param in params.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_setting(job: Job, assignment: str) -> tuple[str, object]:
    """Parse a NAME=VALUE setting. For a dataclass, such as a monitor config, JSON overrides only the given fields."""
    name, _, value = assignment.partition("=")
    param = _get_job_parameters(job).get(name)
    if param is None:
        raise ValueError(f"{job.__name__} has no setting {name!r}")
    if param.annotation in (str, str | None):
        return name, value
    if dataclasses.is_dataclass(param.default):
        return name, dataclasses.replace(param.default, **json.loads(value))
    return name, json.loads(value)


def _run(job: Job, options: argparse.Namespace) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelvane").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(entry.partition("=")[::2] for entry in options.conf)
    )
    result_df = job(spark)
    if options.output:
        result_df.write.parquet(options.output)
        result_df = result_df.sparkSession.read.schema(result_df.schema).parquet(
            options.output
        )
    else:
        result_df.show(options.show, truncate=40)
    return (
        EXIT_CONDITION_MET
        if options.fail_if and not result_df.filter(options.fail_if).isEmpty()
        else 0
    )
