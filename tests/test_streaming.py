"""Streams that stop midway and start again on the same checkpoint, against the jobs over whole tables."""

import pytest
from pyspark.sql import functions as F

from segmentkit.operators import baskets, features
from segmentkit.sources.tables import Tables
from segmentkit.streaming import incremental as S

ONCE = {"availableNow": True}


@pytest.fixture
def arrivals(spark, sf_small, tmp_path):
    """Deliver the first or the second half of a table's rows as new files of its stream."""
    tables = Tables(spark, sf_small)

    def deliver(name: str, half: int):
        rows = getattr(tables, name)
        part = rows.filter(F.pmod(F.xxhash64(rows.columns[0]), F.lit(2)) == half)
        part.repartition(2).write.parquet(f"{tmp_path}/{name}/part={half}")
        return S.read_stream(spark, f"{tmp_path}/{name}/part=*", rows.schema)

    return tables, deliver, str(tmp_path)


def rows_of(frame):
    return sorted(map(repr, map(tuple, frame.collect())))


def test_customer_lrfm_after_a_restart(spark, arrivals):
    tables, deliver, root = arrivals
    for half in (0, 1):
        S.run_until_caught_up([S.start_visit_state(deliver("visit", half), f"{root}/state", f"{root}/ck/visits", ONCE),
                               S.start_line_state(deliver("visit_line", half), f"{root}/state", f"{root}/ck/lines", ONCE)])
    found = S.lrfm_from_state(spark, f"{root}/state")
    want = features.customer_lrfm(tables.visit, tables.visit_line)
    rounded = [*found.columns[:-1], F.round("monetary", 4).alias("monetary")]
    assert rows_of(found.select(*rounded)) == rows_of(want.select(*rounded))


def test_unknown_trend_after_a_restart(spark, arrivals):
    tables, deliver, root = arrivals
    for half in (0, 1):
        S.run_until_caught_up([S.start_unknown_trend(deliver("visit", half), f"{root}/trend", f"{root}/ck/trend", ONCE)])
    unknown = tables.live("visit").filter(F.upper("status") == "UNKNOWN")
    want = unknown.groupBy(F.trunc("scheduled_date", "month").alias("month")).agg(F.count("*"), F.round(F.sum("total_price"), 4))
    assert rows_of(spark.read.parquet(f"{root}/trend").select("month", "visits", F.round("total", 4))) == rows_of(want)


def test_session_baskets_after_a_restart(spark, arrivals):
    tables, deliver, root = arrivals
    for half in (0, 1):
        S.run_until_caught_up([S.start_basket_state(deliver("visit_line", half), tables.visit, tables.service, f"{root}/state",
                                                    f"{root}/ck/baskets", ONCE)])
    assert rows_of(S.baskets_from_state(spark, f"{root}/state")) == rows_of(
        baskets.session_baskets(tables.visit, tables.visit_line, tables.service))
