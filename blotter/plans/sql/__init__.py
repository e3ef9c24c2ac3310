"""Reference SQL for the analyses, in DuckDB's dialect, used as an
independent statement of each result in the tests.

Each ``<name>.sql`` is appended to the shared ``_prefix.sql`` (which defines
``reports``, ``typed``, ``enriched`` and ``stations_geo``); a first line
``-- include: <part>`` pulls in another shared part.  The five input tables
must be registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

from blotter import schemas

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Full SQL text for the analysis ``name``."""
    if name == "table_profile":
        return TABLE_PROFILE_SQL
    body = _read(name)
    parts = [_read("_prefix")]
    lines = body.splitlines()
    while lines and lines[0].startswith("-- include:"):
        parts.append(_read(lines.pop(0).split(":", 1)[1].strip()))
    parts.append("\n".join(lines))
    return "\n".join(parts)


def reference_sql_names() -> list:
    names = sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
    return sorted(names + ["table_profile"])


def _profile_sql() -> str:
    tables = {name: [(f.name, f.dataType.simpleString()) for f in schema.fields]
              for name, schema in schemas.SCHEMAS.items()}
    tables["enriched"] = [(f.name, f.dataType.simpleString())
                          for f in schemas.ENRICHED_SCHEMA.fields]
    selects = []
    for table, cols in tables.items():
        source = table if table != "enriched" else "enriched"
        for col, dtype in cols:
            selects.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{dtype}' AS data_type, "
                f"count(*) AS row_count, count(*) FILTER (WHERE \"{col}\" IS NULL) AS null_count, "
                f"CAST(count(DISTINCT \"{col}\") + max(CASE WHEN \"{col}\" IS NULL THEN 1 ELSE 0 END)"
                f" AS BIGINT) AS distinct_count FROM {source}")
    return _read("_prefix") + "\n" + "\nUNION ALL\n".join(selects)


TABLE_PROFILE_SQL = _profile_sql()
