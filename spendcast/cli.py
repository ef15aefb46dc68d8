"""Command-line interface: `spendcast <command> --option value`. Options are derived from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from spendcast.commands import COMMANDS
from spendcast.errors import JobError
from spendcast.session import build_session

_log = logging.getLogger("spendcast")

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(
    functions: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and report."""
    parser = argparse.ArgumentParser(
        prog="spendcast", description="Customer value analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, description=description, help=summary)
        _add_options(subparser, function)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result as Parquet to a new folder",
        )
        subparser.add_argument(
            "--quiet",
            action="store_true",
            help="do not compute a preview of the result",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run a command and preview or save its result. Return 1 if a check fails or an input is missing."""
    options = vars(build_parser(functions).parse_args(argv))
    name = options.pop("command")
    result_path = options.pop("save_result")
    quiet = options.pop("quiet")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        result = functions[name](
            SparkSession.getActiveSession() or build_session(f"spendcast {name}"),
            **options,
        )
    except JobError as error:
        _log.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif result_path:
        result.write.parquet(result_path)
    elif not quiet:
        result.show(truncate=40)
    return 0


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_PARSERS.get(arg_type, arg_type),
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                required=required,
                default=parameter.default,
                help=(
                    arg_type.__name__
                    if required
                    else f"{arg_type.__name__}; default: {_format_default(parameter.default)}"
                ),
            )


def _format_default(default: object) -> str:
    return " ".join(map(str, default)) if isinstance(default, tuple) else str(default)
