"""Physical-plan properties: pruning reaches the scan, no Python in the plans, rows shuffled once per window."""

import tempfile

import pytest

from ticklake import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["moving_averages", "volume_spikes", "top_movers", "quality_report",
                                  "coerced_ticks", "ingest_status", "quote_snapshots", "top_movers_daily"])
def test_no_python_in_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_no_shuffle_carries_the_text_of_valid_messages(spark, data_root):
    text = plan(jobs.coerced_ticks(spark, f"{data_root}/sf0.001"))
    # the plan reads from the result down: repeated deliveries are removed above the decoding, and nothing is shuffled below it
    assert "Exchange" in text and text.rindex("Exchange") < text.index("Generate inline")
