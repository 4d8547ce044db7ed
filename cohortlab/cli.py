"""The command line: list the jobs, describe one, or run one."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from cohortlab.catalog import JOBS, Job
from cohortlab.periods import DayRange
from cohortlab.session import build_session
from cohortlab.sources.workspace import ScratchScope


def get_job_options(job: Job) -> dict[str, object]:
    """Return the job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it is for")
    describe = subparsers.add_parser(
        "describe", help="show a job's description and options"
    )
    run = subparsers.add_parser("run", help="run a job")
    for subparser in (describe, run):
        subparser.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir", help="folder of the tables, or catalog:<namespace>")
    run.add_argument("options", nargs="*", type=_parse_option, metavar="name=value")
    run.add_argument("--master", help="Spark master, unless spark-submit sets it")
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="N", help="or print N rows of it"
    )
    return parser


def _run_job(job: Job, args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.job, args.master)
    with ScratchScope():
        result_df = job(spark, args.data_dir, **dict(args.options))
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments and run the requested subcommand."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    options = get_job_options(jobs[args.job])
    if args.command == "describe":
        print(inspect.getdoc(jobs[args.job]), "\nOptions:", sep="\n")
        for name, default in options.items():
            print(
                f"  {name}={json.dumps(default, default=_format_option_value, ensure_ascii=False)}"
            )
    elif unknown_options := dict(args.options).keys() - options.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    else:
        _run_job(jobs[args.job], args)


def _format_option_value(value: object) -> object:
    """Convert a date or ``DayRange`` to the format accepted on the command line."""
    return [value.start, value.end] if isinstance(value, DayRange) else str(value)
