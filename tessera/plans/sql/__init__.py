"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``<query>.sql`` file reads the raw tables as views of the same names and
is an independent check of the Spark plan of the same name.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load_sql(name: str | None = None) -> dict[str, str] | str:
    """All reference queries by name, or the text of one."""
    if name is not None:
        return (_DIR / f"{name}.sql").read_text()
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
