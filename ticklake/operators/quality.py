"""The seven data checks on staged ticks.

Each check returns its failing rows; a check passes when it returns none.
``quality_report`` evaluates the row-level checks in one aggregate pass and
the grouped checks (unique id, accepted symbols) as grouped counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL_COLUMNS = ("symbol", "price", "event_timestamp")
POSITIVE_COLUMNS = ("price", "volume")


def check_unique(staged: DataFrame, column: str = "id") -> DataFrame:
    """One row per non-null value held by more than one row, with its count ``n``."""
    return (staged.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_not_null(staged: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per staged row and checked column that is null: ``(id, column_name)``."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return staged.select("id", F.explode(flagged).alias("column_name"))


def check_accepted(staged: DataFrame, accepted: list[str], column: str = "symbol") -> DataFrame:
    """Distinct non-null values outside the accepted list, with ``ticks`` = their row count.

    ``accepted`` is a bounded list of symbols (see ``watch_symbols``), applied
    as a filter before the grouped count.
    """
    outside = staged.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return outside.groupBy(column).agg(F.count(F.lit(1)).alias("ticks"))


def check_positive(staged: DataFrame, columns=POSITIVE_COLUMNS) -> DataFrame:
    """One row per staged row and column that is null or <= 0: ``(id, column_name, value)``."""
    flagged = F.filter(
        F.array(*[
            F.when(F.col(c).isNull() | (F.col(c) <= 0),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).cast("decimal(20,2)").alias("value")))
            for c in columns
        ]),
        lambda x: x.isNotNull(),
    )
    return staged.select("id", F.inline(flagged))


def duplicate_staged_keys(staged: DataFrame) -> DataFrame:
    """Natural keys held by more than one staged row, with their ids and whether prices differ."""
    return (
        staged.groupBy("symbol", "event_timestamp")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"),
             (F.min("price") != F.max("price")).alias("prices_differ"))
        .where(F.col("n") > 1)
    )


CHECKS = (
    ("unique_id", "id"),
    ("not_null_symbol", "symbol"),
    ("not_null_price", "price"),
    ("not_null_event_timestamp", "event_timestamp"),
    ("accepted_values_symbol", "symbol"),
    ("positive_price", "price"),
    ("positive_volume", "volume"),
)


def quality_report(staged: DataFrame, accepted: list[str]) -> DataFrame:
    """One row per check: ``(check, column, failures, status)``; status is 'pass' when failures = 0."""
    row_checks = [name for name, _ in CHECKS if name not in ("unique_id", "accepted_values_symbol")]
    conditions = {
        "not_null_symbol": F.col("symbol").isNull(),
        "not_null_price": F.col("price").isNull(),
        "not_null_event_timestamp": F.col("event_timestamp").isNull(),
        "positive_price": F.col("price").isNull() | (F.col("price") <= 0),
        "positive_volume": F.col("volume").isNull() | (F.col("volume") <= 0),
    }
    row_level = staged.agg(*[F.count_if(conditions[name]).alias(name) for name in row_checks]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("failures"))
                           for name in row_checks])))
    unique = check_unique(staged).agg(F.lit("unique_id").alias("check"), F.count(F.lit(1)).alias("failures"))
    accepted_fail = check_accepted(staged, accepted).agg(
        F.lit("accepted_values_symbol").alias("check"), F.count(F.lit(1)).alias("failures"))
    columns = F.create_map(*[x for name, col in CHECKS for x in (F.lit(name), F.lit(col))])
    return (
        unique.unionByName(row_level).unionByName(accepted_fail)
        .select("check", columns[F.col("check")].alias("column"), F.col("failures").cast("bigint").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    )
