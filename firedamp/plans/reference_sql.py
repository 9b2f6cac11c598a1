"""DuckDB statements that state what the SQL-expressible jobs return.

Each ``sql/<job>.sql`` file is written against the raw tables plus shared
relations: ``readings`` and ``later`` (the loaded readings, and those that came
later) and ``validated`` (the parsed scoring requests). ``statement(name)`` returns a self-contained statement
over views named after the tables; tests run it in DuckDB and compare it
with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared relations, in dependency order, and the file defining each.
SHARED = [("readings", "load_readings"), ("validated", "validate_requests")]


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Self-contained DuckDB statement for job ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    ctes = []
    for rel, source in SHARED:
        if source != name and re.search(rf"\b{rel}\b", body):
            ctes.append(f"{rel} AS (\n{(SQL_DIR / f'{source}.sql').read_text()}\n)")
    if re.search(r"\bFROM later\b", body):
        later = (SQL_DIR / "load_readings.sql").read_text().replace("gas_readings", "later_readings")
        ctes.append(f"later AS (\n{later}\n)")
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
