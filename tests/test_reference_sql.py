"""Every job equals its DuckDB reference SQL over the test tables."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from ticklake import jobs
from ticklake.sqlref import reference_sql

SQL = reference_sql()
SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, base)
    con = duck(base)
    want_cols = [d[0] for d in con.execute(SQL[name]).description]
    assert df.columns == want_cols
    extra, missing, n_extra, n_missing = diff(spark_rows(df), duck_rows(con, SQL[name]))
    assert (n_extra, n_missing) == (0, 0), (extra, missing)


ORDERED = ("price_series", "average_series", "movers_board", "spike_counts", "symbol_options")
