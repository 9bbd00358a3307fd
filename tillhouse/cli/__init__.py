"""Command-line interface for running jobs manually or from a scheduler."""

import logging
import signal
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tillhouse.cli.arguments import build_parser
from tillhouse.periods import EmptyRangeError
from tillhouse.plans.registry import UnknownFileTypeError
from tillhouse.session import start_session
from tillhouse.sources.inputs import MissingSourceError
from tillhouse.storage.files import ConcurrentWriteError
from tillhouse.storage.table import MissingTableError
from tillhouse.warehouse.declared_tests import InvalidDeclarationError

log = logging.getLogger("tillhouse")

# Exit codes. Python already uses 1 for unhandled exceptions and 2 for invalid arguments.
EXIT_SUCCESS = 0
EXIT_WITH_FAILURES = 3
EXIT_ABORTED = 4

# Errors that an operator can act on without a stack trace.
_HANDLED_ERRORS = (
    AnalysisException,
    InvalidDeclarationError,
    ConcurrentWriteError,
    EmptyRangeError,
    MissingSourceError,
    MissingTableError,
    UnknownFileTypeError,
)


def main() -> int:
    """Run the command in ``sys.argv``. On SIGTERM, end its stages and release the lake lock."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    signal.signal(signal.SIGTERM, lambda signum, _frame: sys.exit(128 + signum))
    return run_command(sys.argv[1:])


def run_command(argv: Sequence[str]) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    try:
        passed = args.command(start_session(dict(args.conf)), args)
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return EXIT_ABORTED
    return EXIT_WITH_FAILURES if passed is False else EXIT_SUCCESS
