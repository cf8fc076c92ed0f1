"""Command-line interface with one subcommand per job or service.

Options are generated from each function's signature, so the two cannot drift apart.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import datetime
from typing import Any, get_args, get_type_hints

from paysieve.plans.catalog import JOBS, SERVICES, Job
from paysieve.session import build_session
from paysieve.storage import Folder

COMMANDS = {**SERVICES, **JOBS}


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Job] = COMMANDS,
    **parser_kwargs: str,
) -> None:
    args = build_parser(commands, **parser_kwargs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    spark = build_session(f"paysieve {args.command}", args.master, dict(args.conf))
    command = commands[args.command]
    result = command(
        spark,
        **{
            param.name: getattr(args, param.name)
            for param in _get_command_parameters(command)
        },
    )
    if args.save:
        result = Folder(spark, args.save).save_table(result)
    if args.show:
        result.show(args.show, truncate=False)


def build_parser(
    commands: Mapping[str, Job] = COMMANDS,
    prog: str = "paysieve",
    about: str = "Fraud analytics for person-to-person payments.",
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    group = common.add_argument_group("options of every command")
    group.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    group.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_spark_conf,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    group.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet table"
    )
    group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )

    parser = argparse.ArgumentParser(prog=prog, description=about)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        type_hints = get_type_hints(command)
        for param in _get_command_parameters(command):
            _add_parameter_argument(subparser, param, type_hints[param.name])
    return parser


def _get_command_parameters(command: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_parameter_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter, type_hint: Any
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    default = param.default
    if default is inspect.Parameter.empty:
        parser.add_argument(
            param.name, nargs="?" if type(None) in get_args(type_hint) else None
        )
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    elif is_dataclass(default) or isinstance(default, Mapping):
        parse = _wrap_parse_errors(
            lambda text: _apply_overrides(default, json.loads(text))
        )
        default_json = json.dumps(default, default=asdict)
        parser.add_argument(
            flag,
            type=parse,
            default=default,
            metavar="JSON",
            help=f"changes to {default_json}",
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        arg_type = (get_args(type_hint) or (type_hint,))[0]
        parse = datetime.fromisoformat if arg_type is datetime else arg_type
        parser.add_argument(
            flag,
            type=parse,
            default=default,
            help=None if default is None else f"default: {default}",
        )


def _apply_overrides(default: Any, overrides: Any) -> Any:
    """Recursively apply ``overrides`` to ``default``. Mappings keep only the keys listed in ``overrides``."""
    if is_dataclass(default):
        return replace(
            default,
            **{
                name: _apply_overrides(getattr(default, name), value)
                for name, value in overrides.items()
            },
        )
    if isinstance(default, Mapping):
        return {
            name: _apply_overrides(default[name], value)
            for name, value in overrides.items()
        }
    return tuple(overrides) if isinstance(overrides, list) else overrides


def _wrap_parse_errors(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``parse`` so that the cause of a parse error appears in the usage message."""

    def wrapper(text: str) -> Any:
        try:
            return parse(text)
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"cannot apply {text}: {error}") from error

    return wrapper
