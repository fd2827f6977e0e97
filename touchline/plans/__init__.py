"""Jobs built from the operators: extracts, star tables, warehouse loads and reports.

Next to the modules, ``<job>.sql`` files state in DuckDB SQL (over the landed
tables as views under their names) what some jobs return; the tests run
each job against its statement.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name to the SQL text that states its result."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
