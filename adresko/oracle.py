"""Reference SQL of the queries, for DuckDB over the same input tables.

The SQL files beside the operators restate what each query returns in plain SQL, as an
independent second implementation that the tests compare the Spark jobs with. Each
file is a final SELECT, optionally preceded by extra common table expressions
(starting with a comma); the shared staging and registry expressions are prepended.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ["staged_rows", "staged_changes", "registry_tables", "validated_changes", "csv_line_rules"]


def _read(name: str) -> str:
    return resources.files("adresko.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    lines = [ln for ln in _read(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def query_names() -> list[str]:
    files = resources.files("adresko.operators").joinpath("sql").iterdir()
    names = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return [n for n in names if n not in _SHARED]


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL of one query over views named after the input tables."""
    shared = ",\n".join(_body(n) for n in _SHARED)
    query = _body(name)
    if query.startswith(","):
        return f"WITH {shared}\n{query}"
    return f"WITH {shared}\n{query}"


def oracle_sql_by_query() -> dict[str, str]:
    return {name: reference_sql(name) for name in query_names()}
