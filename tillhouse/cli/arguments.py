"""CLI argument definitions. Each command's help text comes from its function's docstring."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date
from pathlib import Path

from tillhouse.catalog import discover_queries
from tillhouse.cli import commands
from tillhouse.plans.daily import LAYERS
from tillhouse.plans.publishing import MAX_FAILING_PERCENT
from tillhouse.plans.registry import Source, sources_from_json


def iso_date(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date."""
    return date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` Spark setting."""
    name, value = text.split("=", 1)
    return name, value


def registry_file(path: str) -> list[Source]:
    """Load the source registry from a local JSON file."""
    try:
        return sources_from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, KeyError) as error:
        raise ArgumentTypeError(f"{path} is no source registry: {error!r}") from error


ARGUMENTS = {
    "day": {"type": iso_date, "help": "the business day"},
    "first": {"type": iso_date, "help": "the first day"},
    "last": {"type": iso_date, "help": "the last day"},
    "days": {"type": iso_date, "nargs": "*", "help": "order days (default: all)"},
    "tables": {
        "nargs": "*",
        "help": "table names (default: all that are stored by day)",
    },
    "selection": {"nargs": "+", "help": f"table names, or layers: {', '.join(LAYERS)}"},
    "file": {"type": Path, "help": "a JSON file that declares data tests"},
    "job": {"choices": commands.STREAM_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a Spark SQL statement, or - to read it from standard input"},
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--landing": {
        "required": True,
        "help": "the folder of delivered files or input tables",
    },
    "--archive": {"required": True, "help": "the folder of archived loads"},
    "--data": {
        "required": True,
        "help": "a folder of input tables or, for most reports, a lake",
    },
    "--inbox": {
        "required": True,
        "help": "the folder in which the stream's Parquet files arrive",
    },
    "--registry": {
        "type": registry_file,
        "default": [],
        "help": "a JSON file that lists sources",
    },
    "--rates-day": {
        "type": iso_date,
        "help": "convert prices at the rates known on this day",
    },
    "--split-csv": {
        "action": "store_true",
        "help": "no field spans lines, so split large files",
    },
    "--late-orders": {
        "action": "store_true",
        "help": "take orders from later deliveries too",
    },
    "--test-day-only": {
        "action": "store_true",
        "help": "test the day's rows, not the whole fact",
    },
    "--max-failing-percent": {"type": int, "default": MAX_FAILING_PERCENT},
    "--files-per-batch": {"type": int, "default": 1000},
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running, with a batch this often",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
}

_RUN_FLAGS = ("--lake", "--landing", "--registry", "--rates-day")
_FILE_FLAGS = ("--split-csv", "--late-orders")
_OUTPUT_FLAGS = ("--output", "--rows")

COMMANDS: dict[Callable, tuple[str, ...]] = {
    commands.run_day: ("day", *_RUN_FLAGS, *_FILE_FLAGS, "--test-day-only"),
    commands.backfill: ("first", "last", *_RUN_FLAGS, *_FILE_FLAGS, "--test-day-only"),
    commands.run_only: ("day", "selection", *_RUN_FLAGS, *_FILE_FLAGS),
    commands.rerun_orders: ("day", *_RUN_FLAGS),
    commands.ingest: ("day", "--lake", "--landing", "--registry", *_FILE_FLAGS),
    commands.rebuild: ("--lake", "--archive", "--rates-day"),
    commands.stream: ("job", "--lake", "--inbox", "--files-per-batch", "--every"),
    commands.check: ("days", "--lake"),
    commands.check_declared: ("file", "--lake", "--rows"),
    commands.erase_departed: ("--lake",),
    commands.publish: ("days", "--lake", "--max-failing-percent"),
    commands.purge: ("days", "--lake"),
    commands.export: ("--lake",),
    commands.compact: ("tables", "--lake"),
    commands.tables: ("--lake",),
    commands.unused_folders: ("--lake",),
    commands.query: ("name", "--data", *_OUTPUT_FLAGS),
    commands.sql: ("statement", "--lake", *_OUTPUT_FLAGS),
}

# Per-command overrides that make a required argument optional.
ARGUMENT_OVERRIDES = {(commands.run_only, "--landing"): {"required": False}}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the selected function as ``command``."""
    parser = ArgumentParser(
        prog="tillhouse", description="A retail lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary
        )
        subparser.description = summary
        subparser.set_defaults(command=command)
        for name in (*arg_names, "--conf"):
            subparser.add_argument(
                name, **ARGUMENTS[name] | ARGUMENT_OVERRIDES.get((command, name), {})
            )
    return parser
