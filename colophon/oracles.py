"""Reference SQL kept beside the jobs, one ``plans/sql/<query>.sql`` file per query.

Each statement is DuckDB SQL over views named after the raw tables and
states what the job of the same name returns; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


FRAGMENT_MARK = "-- with: "


def reference_sql() -> dict[str, str]:
    """Query name -> SQL. Files starting with ``_`` are shared CTE fragments; a query file
    whose first line is ``-- with: <fragment>`` continues that fragment's WITH chain."""
    folder = resources.files("colophon.plans") / "sql"
    texts = {e.name.removesuffix(".sql"): e.read_text() for e in folder.iterdir() if e.name.endswith(".sql")}
    out = {}
    for name, text in sorted(texts.items()):
        if name.startswith("_"):
            continue
        first, _, rest = text.partition("\n")
        if first.startswith(FRAGMENT_MARK):
            text = texts[first.removeprefix(FRAGMENT_MARK).strip()] + "\n" + rest
        out[name] = text
    return out
