"""Reference SQL of queries whose answer SQL can state.

Each `<query>.sql` file beside the job modules is DuckDB SQL over the tables
registered as views under their own names.  Tests run it and compare its
result with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file of this package."""
    out = {}
    for entry in resources.files("riskframe.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
