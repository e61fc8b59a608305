"""Reference SQL of the standard runs, for checking them with DuckDB.

Each ``sql/<query>.sql`` file states in DuckDB SQL what the query of the
same name in ``standard`` returns with its standard parameters, over the
input tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has a reference statement."""
    folder = resources.files("gantry.plans").joinpath("sql")
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
