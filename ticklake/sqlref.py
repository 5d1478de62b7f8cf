"""DuckDB SQL that states what a query returns, kept beside the query's code.

Each ``<query>.sql`` file reads the tables as views named after them
(``raw_ticks``, ``tick_messages``, ``minute_bars``, ``bar_frames``,
``watchlists``) with the same parameters the job in ``ticklake.jobs`` uses.
The test suite compares every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
