"""DuckDB statements of what the queries must return, used to test them.

Each package keeps them in its ``sql`` folder, one file per result. A file that builds on other
results lists them in a ``-- uses:`` line and reads them like tables. An entry ``table=result``
puts a result in the place of an input table.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def crosscheck_sql(name: str) -> str:
    """A self-contained statement for the named result, over views of the input tables."""
    steps: dict[str, str] = {}

    def add(entry: str) -> None:
        alias, _, result = entry.rpartition("=")
        text = SQL_FILES[result].read_text(encoding="utf-8")
        for used in " ".join(
            re.findall(r"^-- uses: (.+)$", text, re.MULTILINE)
        ).split():
            add(used)
        steps.setdefault(alias or result, text)

    add(name)
    definitions = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in steps.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
