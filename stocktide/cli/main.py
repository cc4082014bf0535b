"""CLI entry point: parse the arguments and run the command. Failed jobs exit with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stocktide.cli.commands import COMMANDS
from stocktide.cli.options import OPTIONS, json_file
from stocktide.errors import StockError
from stocktide.session import build_session
from stocktide.sources.locations import LocationResolver


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stocktide").setLevel(logging.INFO)
    locations = LocationResolver(
        spark or build_session(f"stocktide {args.command}"),
        args.jdbc_options,
        args.connections,
    )
    command = COMMANDS[args.command]
    kwargs = {
        name: _open_option_value(name, getattr(args, name), locations)
        for name in inspect.signature(command).parameters
    }
    try:
        _output_result(command(**kwargs), args.output, args.show)
    except StockError as error:
        raise SystemExit(f"failed: {error}") from error
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stocktide", description="Gather, consolidate and report warehouse stock."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, command in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__, allow_abbrev=False
        )
        for parameter in inspect.signature(command).parameters.values():
            _add_option(subparser, parameter)
        _add_shared_options(subparser)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = OPTIONS[parameter.name]
    is_required = parameter.default is parameter.empty
    default = None if is_required else parameter.default
    parser.add_argument(
        f"--{option.flag or parameter.name.replace('_', '-')}",
        dest=parameter.name,
        required=is_required,
        default=default,
        type=option.parse,
        choices=option.choices,
        nargs="+" if option.several else None,
        metavar=parameter.name.upper(),
        help=option.help if default is None else f"{option.help} (default: {default})",
    )


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of every command")
    group.add_argument(
        "--jdbc-options",
        type=json_file,
        default={},
        help="JSON file of user, password and the like",
    )
    group.add_argument(
        "--connections",
        type=int,
        default=2,
        help="connections to each database (default: 2)",
    )
    group.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows of a result to print (default: 20)",
    )
    group.add_argument(
        "--output", help="a new folder to write all rows of the result to, as Parquet"
    )


def _open_option_value(name: str, value: Any, locations: LocationResolver) -> Any:
    opener = OPTIONS[name].open
    return value if value is None or opener is None else opener(locations, value)


def _output_result(result: Any, output_path: str | None, max_rows: int) -> None:
    match result:
        case DataFrame() if output_path:
            result.write.parquet(output_path)
        case DataFrame():
            result.show(max_rows, truncate=False)
        case list():
            for entry in result:
                print(entry)
        case _ if result is not None:
            print(result)
