"""Command-line interface: ``python -m gridlens <job> --input <folder> [--output <folder>] [options]``.

Each job's options are derived from its function signature.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from gridlens.plans.registry import JOBS
from gridlens.runtime import build_session
from gridlens.sources.table import store

_COMMON_PARAMS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result. With ``--output``, also write it to ``<output>/<job>``."""
    options = vars(build_parser().parse_args(argv))
    job_name = options["job"]
    options["spark"] = build_session(
        job_name, dict(setting.split("=", 1) for setting in options["conf"])
    )
    result = _call_with_options(JOBS[job_name], options)
    if options["output_dir"]:
        result = store(result, f"{options['output_dir']}/{job_name}")
    result.show(options["show"])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gridlens", description="Run a job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            help="folder for the result and all else that the job writes",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
        _add_options(subparser, job)
    return parser


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(target, eval_str=True).parameters.values())


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each job-specific parameter of ``target``, expanding dataclasses into their fields."""
    for parameter in _get_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation is bool:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"), action="store_true"
            )
        elif parameter.name not in _COMMON_PARAMS:
            origin = get_origin(parameter.annotation)
            is_required = parameter.default is parameter.empty
            arg_type = (
                get_args(parameter.annotation)[0]
                if origin in (Sequence, UnionType)
                else parameter.annotation
            )
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_parse_utc_datetime if arg_type is datetime else arg_type,
                nargs="+" if origin is Sequence else None,
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )


def _call_with_options(target: Callable, options: dict[str, Any]) -> Any:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        is_dataclass = dataclasses.is_dataclass(parameter.annotation)
        return (
            _call_with_options(parameter.annotation, options)
            if is_dataclass
            else options[parameter.name]
        )

    return target(
        **{
            parameter.name: resolve_argument(parameter)
            for parameter in _get_parameters(target)
        }
    )


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
