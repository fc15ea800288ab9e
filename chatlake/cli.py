"""Command-line interface. Arguments and help are generated from command and plan signatures and docstrings."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import chatlake
from chatlake.commands import COMMANDS
from chatlake.plans.catalog import PLANS
from chatlake.session import build_session
from chatlake.sources.scratch import scratch_scope


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command in its own Spark session. Exit with a short message on an invalid path, column or value."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatlake").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        try:
            execute(spark, args)
        except (
            AnalysisException,
            FileExistsError,
            FileNotFoundError,
            ValueError,
        ) as error:
            sys.exit(f"chatlake: {error}")


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, show or write its result if it has one, and clean up its scratch directories."""
    _, *param_names = inspect.signature(args.function).parameters
    with scratch_scope(spark):
        result = args.function(
            spark, **{name: getattr(args, name) for name in param_names}
        )
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)


def build_parser(
    package: ModuleType = chatlake,
    commands: Sequence[Callable] = COMMANDS,
    plans: Mapping[str, Callable] = PLANS,
) -> argparse.ArgumentParser:
    """Build the parser for a package's commands, with its plans under the ``run`` subcommand."""
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands:
        _add_arguments(
            subparsers.add_parser(
                command.__name__.replace("_", "-"), **_help_kwargs(command)
            ),
            command,
        )
    if plans:
        run_parser = subparsers.add_parser(
            "run", help="Run a ready-made plan over a data folder."
        )
        subparsers = run_parser.add_subparsers(metavar="PLAN", required=True)
        for name, plan in plans.items():
            _add_arguments(subparsers.add_parser(name, **_help_kwargs(plan)), plan)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add required parameters as positional arguments, and parameters with defaults as options."""
    hints = get_type_hints(function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        kwargs = _argument_kwargs(hints[parameter.name])
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
    if hints["return"] is not type(None):
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
    parser.set_defaults(function=function)


def _argument_kwargs(hint: Any) -> dict[str, Any]:
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is UnionType:
        return _argument_kwargs(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin in (list, Sequence):
        return {"type": type_args[0], "nargs": "+"}
    return (
        {"action": argparse.BooleanOptionalAction} if hint is bool else {"type": hint}
    )


def _help_kwargs(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function).replace("``", "")
    return {"help": text.partition("\n")[0], "description": text}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
