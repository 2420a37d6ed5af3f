"""DuckDB statements that state independently what some jobs return.

Each ``<name>.sql`` file holds the statement for the job of the same name,
written over views named after the tables (``bar_history``, ``firms``, ...).
A ``{other}`` placeholder inlines another statement as a subquery; files whose
name starts with ``_`` are shared fragments, not jobs. Fragments over bars read a
``bars_in`` relation that the including statement defines. They are used by the
test suite to check the Spark jobs row for row.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{(_?[a-z][a-z_]*)\}")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: statement(m.group(1)), text)
