"""Reference SQL statements of the jobs, for checking the Spark plans against DuckDB.

Each ``<name>.sql`` states what the job of that name returns over tables registered as views
named ``listings``, ``listing_feed`` and ``operators``. Shared steps live in their own files and
are pulled in by a ``-- include: <file>`` line.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The statement ``name.sql`` with its includes expanded."""
    out = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.strip().startswith("-- include:"):
            out.append(load(line.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of complete statements (include-only fragments are skipped)."""
    fragments = {"normalized_listings", "matched_pairs", "flagged_rows", "feed_parsed"}
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in fragments)
