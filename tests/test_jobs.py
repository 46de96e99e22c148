"""Jobs write their tables, replace them on a rerun, and return what they stored."""

from loadwave.operators.summary import cycle_summary


def test_floored_levels_fixture(spark):
    import datetime as dt

    from loadwave.operators.levels import floored_levels

    # Made-up change records of one meter.
    deltas = [2, -3, -1, 4, -1, -5, 2]
    rows = [(i, "U", 1, dt.datetime(2025, 1, 1, 0, i), float(d)) for i, d in enumerate(deltas)]
    df = spark.createDataFrame(rows, "delta_id long, Unit string, RunNumber long, Local_time timestamp_ntz, delta double")
    got = [r["level"] for r in floored_levels(df).orderBy("delta_id").collect()]
    assert got == [2.0, 0.0, 0.0, 4.0, 3.0, 0.0, 2.0]
