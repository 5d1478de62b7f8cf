"""Small builders for test DataFrames."""

import datetime as dt
from decimal import Decimal

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ticks(spark, rows):
    """Stored ticks from (id, symbol, price, volume, time) tuples."""
    from ticklake import schemas

    data = [
        (i, s, Decimal(str(p)) if p is not None else None, v, at(t) if t else None, at(t) if t else None,
         t[:7].replace("-", "_") if t else None)
        for i, s, p, v, t in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_TICKS)


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
