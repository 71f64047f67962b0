"""DuckDB statements of what each deterministic job returns.

Each ``<job>.sql`` file beside the job's code is a DuckDB query over views
named after the stored tables; ``common_views.sql`` holds the shared
definitions (deduplicated readings, trial metadata, examples, the key hash
and the landing-line rule) that the statements build on.  Tests run both
engines on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

PLANS_DIR = Path(__file__).resolve().parent
STREAMING_DIR = PLANS_DIR.parent / "streaming"
COMMON = "common_views"


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    prelude = (PLANS_DIR / f"{COMMON}.sql").read_text()
    out = {}
    for folder in (PLANS_DIR, STREAMING_DIR):
        for path in sorted(folder.glob("*.sql")):
            if path.stem != COMMON:
                out[path.stem] = prelude + "\n" + path.read_text()
    return out
