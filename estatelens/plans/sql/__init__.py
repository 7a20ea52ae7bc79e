"""Reference SQL (DuckDB dialect) stating what the analysis jobs return, over
the tables registered as views under their own names.  The test suite runs
each statement and compares it with the Spark job of the same name.

``{clean_districts}`` in a statement stands for the clean feature table
(``clean_districts.sql``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if "{clean_districts}" in text:
        text = text.replace("{clean_districts}", (_HERE / "clean_districts.sql").read_text())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "clean_districts")
