"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file is named for what it computes and reads the stored tables as views of the
same names. The test suite runs them beside the Spark jobs and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
