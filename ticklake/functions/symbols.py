"""Symbol normalisation and watchlist parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space stripped around watchlist entries: the characters Python's
# str.strip() removes (ASCII white space, separators, NEL and Unicode spaces).
_WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
_STRIP = f"^{_WS}+|{_WS}+$"


def staged_symbol(symbol: Column) -> Column:
    """Staging form of a stored symbol: leading/trailing spaces removed, upper-cased."""
    return F.upper(F.trim(symbol))


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """Each watchlist text as its set of symbols: ``(list_name, symbol)``.

    Entries are split on commas, stripped of surrounding white space (spaces,
    tabs, newlines and other Unicode spaces), upper-cased and dropped when
    empty; each symbol is kept once per list.  A null text gives no rows.
    """
    entry = F.explode(F.split(F.col("symbols"), ","))
    return (
        watchlists.where(F.col("symbols").isNotNull())
        .select("list_name", entry.alias("raw"))
        .select("list_name", F.upper(F.regexp_replace("raw", _STRIP, "")).alias("symbol"))
        .where(F.col("symbol") != "")
        .dropDuplicates(["list_name", "symbol"])
    )


def watchlist(watchlists: DataFrame, name: str = "default") -> DataFrame:
    """The parsed symbols of one named list: one ``symbol`` column."""
    return parse_watchlists(watchlists.where(F.col("list_name") == name)).select("symbol")


def watch_symbols(watchlists: DataFrame, name: str = "default") -> list[str]:
    """The parsed symbols of one list, sorted.

    A list is the text of one table cell, so it is read once and used as
    literals (partition filters, ``isin`` pushdown).
    """
    return sorted(r.symbol for r in watchlist(watchlists, name).collect())
