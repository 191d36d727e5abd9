"""Command-line interface: ``python -m shelftalk JOB DATA_DIR [options]``.

Each job's arguments are derived from its function signature. A dataclass parameter expands to one
option per field.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass
from types import NoneType, UnionType
from typing import get_args

from shelftalk.registry import Job, discover_jobs
from shelftalk.session import build_session
from shelftalk.sources.filesystem import exists

MAX_DISPLAY_ROWS = 20


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number of 0 or more")
    return int(text)


_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": _count},
    bool: {"action": "store_true"},
    list[str]: {"nargs": "+"},
    tuple[str, ...]: {"nargs": "+"},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the registered jobs."""
    parser = argparse.ArgumentParser(prog="shelftalk", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    arg_type = parameter.annotation
    if is_dataclass(arg_type):
        for field in inspect.signature(arg_type).parameters.values():
            _add_argument(parser, field)
        return
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE.get(arg_type, {"type": arg_type}))
    if parameter.default:
        kwargs["help"] = "default: %(default)s"
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(option, default=parameter.default, **kwargs)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, log its reports, and save its result or show the first rows."""
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    job: Job = arguments.pop("job")
    output_path = arguments.pop("save")
    for name, arg_type in inspect.get_annotations(job).items():
        if is_dataclass(arg_type):
            arguments[name] = arg_type(
                *(arguments.pop(field.name) for field in fields(arg_type))
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelftalk").setLevel(logging.INFO)

    spark = build_session(f"shelftalk {job.__name__}")
    if output_path and exists(spark, output_path):
        parser.error(f"{output_path} exists already")
    result = job(spark, **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS)
