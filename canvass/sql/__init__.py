"""Reference SQL (DuckDB dialect) stating what each query returns.

The files are independent restatements of the queries over the same input
tables, registered as views under their table names. Tests compare each
Spark job with its statement here. A query file may reference the common
table expressions of the prelude files named on its first line
(``-- uses: leads, archive``).
"""

from __future__ import annotations

from importlib import resources

_PRELUDES = {
    "leads": ["prelude_leads.sql"],
    "archive": ["prelude_archive.sql"],
    "cells": ["prelude_cells.sql"],
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("prelude_"))


def _prelude(use: str) -> list[str]:
    if use == "raw_leads":
        # The lead chain over the raw place table loaded from the archive.
        leads = _read("prelude_leads.sql").replace("FROM landed_places", "FROM raw_places")
        return [_read("prelude_archive.sql"), _read("prelude_raw_places.sql"), leads]
    return [_read(f) for f in _PRELUDES[use]]


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    body = _read(f"{name}.sql")
    first = body.splitlines()[0] if body else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return body
    ctes = ",\n".join(part.strip().rstrip(",") for u in uses for part in _prelude(u))
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS q"
