"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``sql/<query>.sql`` file states what one job returns, over the source
tables registered as views under their own names.  Files whose name starts
with an underscore are shared ``WITH`` clauses (the cleaning, standardizing
and enrichment chain), referenced as ``-- include: <name>`` on the first
line of a query file and spliced in front of it.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("aerowx.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    return expand_includes(_text(name))


def expand_includes(body: str) -> str:
    """Splices the shared ``WITH`` clauses named on a leading ``-- include:`` line."""
    first, _, rest = body.partition("\n")
    if first.startswith("-- include:"):
        parts = [p.strip() for p in first.split(":", 1)[1].split(",")]
        prelude = ",\n".join(_text(p).strip() for p in parts)
        joiner = "\n" if rest.lstrip().upper().startswith("SELECT") else ",\n"
        return f"WITH {prelude}{joiner}{rest}"
    return body


def reference_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("aerowx.plans").joinpath("sql").iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = reference_sql(name[:-4])
    return out
