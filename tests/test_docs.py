"""Tests that the documentation stays in sync with the queries and CLI commands."""

import re
from pathlib import Path
from tillhouse.cli.arguments import COMMANDS

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    documented_commands = set(
        re.findall(r"`([a-z-]+)`", (ROOT / "README.md").read_text(encoding="utf-8"))
    )
    assert {
        command.__name__.replace("_", "-") for command in COMMANDS
    } <= documented_commands
