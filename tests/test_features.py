"""Customer features, scaling and weights on small hand-made tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmentkit.operators import ahp, features, scaling, scoring

VISIT = ("visit_id bigint, ref_number string, member_id bigint, branch_id bigint, scheduled_date timestamp, "
         "total_price double, status string, created_at timestamp, updated_at timestamp, deleted_at timestamp")
LINE = ("line_id bigint, ref_number string, visit_id bigint, service_id bigint, quantity int, sale_price double, "
        "duration double, status string, scheduled_date timestamp, created_at timestamp, deleted_at timestamp")


def ts(s):
    return dt.datetime.fromisoformat(s)


def visit(vid, member, when, total, status, deleted=None):
    return (vid, None, member, 1, ts(when), total, status, ts(when), ts(when), deleted)


def line(lid, vid, status, price=10.0, deleted=None):
    return (lid, None, vid, 1, 1, price, 30.0, status, None, ts("2024-01-01 00:00:00"), deleted)


def test_lrfm_whole_days_and_anchor(spark):
    visits = spark.createDataFrame([
        visit(1, 7, "2024-01-01 23:00:00", 100.0, "PAID"),
        visit(2, 7, "2024-01-02 01:00:00", 50.0, "PAID"),
        visit(3, 8, "2024-01-10 00:00:00", 80.0, "VOID"),
    ], VISIT)
    lines = spark.createDataFrame([], LINE)
    row = features.customer_lrfm(visits, lines).collect()
    assert [(r.member_id, r.length, r.recency, r.frequency, r.monetary) for r in row] == [(7, 0, 7, 2, 150.0)]


def test_valid_visit_rules(spark):
    visits = spark.createDataFrame([
        visit(1, 1, "2024-01-01 10:00:00", 10.0, "UNKNOWN"),   # all lines cancelled: dropped
        visit(2, 1, "2024-01-02 10:00:00", 10.0, "UNKNOWN"),   # some cancelled: kept
        visit(3, 1, "2024-01-03 10:00:00", 10.0, "unknown"),   # no lines: kept
        visit(4, 1, "2024-01-04 10:00:00", 10.0, "PAID"),      # paid with all cancelled: kept
        visit(5, 1, "2024-01-05 10:00:00", 10.0, "Paid"),      # mixed case: not a sale
        visit(6, 1, "2024-01-06 10:00:00", 10.0, "PAID", ts("2024-02-01 00:00:00")),  # tombstoned
    ], VISIT)
    lines = spark.createDataFrame([
        line(1, 1, "CANCELED"), line(2, 1, "CANCELED"), line(3, 2, "CANCELED"), line(4, 2, "COMPLETED"),
        line(5, 4, "CANCELED"), line(6, 1, "COMPLETED", deleted=ts("2024-01-09 00:00:00")),
    ], LINE)
    got = sorted(r.visit_id for r in features.valid_visits(visits, lines).collect())
    assert got == [2, 3, 4]
    cancelled = features.all_cancelled_visits(visits, lines).collect()
    assert [(r.visit_id, r.lines) for r in cancelled] == [(1, 2)]


def test_imputed_birth_date(spark):
    lrfm = spark.createDataFrame([(i, 0, 0, 1, 1.0) for i in range(1, 6)],
                                 "member_id bigint, length bigint, recency bigint, frequency bigint, monetary double")
    births = [dt.date(2021, 3, 5), dt.date(2021, 7, 9), dt.date(2022, 11, 2), dt.date(2023, 11, 20), None]
    members = spark.createDataFrame([(i + 1, b) for i, b in enumerate(births)], "member_id bigint, date_of_birth date")
    visits = spark.createDataFrame([visit(1, 1, "2024-01-01 00:00:00", 1.0, "PAID")], VISIT)
    got = {r.member_id: r.date_of_birth for r in features.imputed_age(lrfm, members, visits).collect()}
    assert got[5] == dt.date(2021, 11, 1)


def test_whole_months(spark):
    members = spark.createDataFrame([(1, dt.date(2023, 1, 30), None)],
                                    "member_id bigint, date_of_birth date, deleted_at timestamp")
    visits = spark.createDataFrame([visit(1, 1, "2023-02-28 10:00:00", 1.0, "PAID")], VISIT)
    assert features.age_at_last_paid(members, visits).first().age_months == 1


def test_yeo_johnson_lambda(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 1, 1, 2, 2, 3, 5, 8, 20, 60]], "x double")
    lam = scaling.yeo_johnson_lambdas(df, ["x"])["x"]
    assert lam == pytest.approx(-0.6271, abs=1e-4)


def test_z_scores_population(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 1, 4, 6])], "id int, x double")
    got = [r.z for r in scaling.z_scores(df, ["x"], ["z"], ["id"]).orderBy("id").collect()]
    assert got == pytest.approx([-1.1531, -0.7338, 0.5241, 1.3628], abs=1e-4)


def test_min_max_constant_gives_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0)], "id int, a double, b double")
    rows = scaling.min_max(df, ["a", "b"], cost=("b",), keep=["id"]).orderBy("id").collect()
    assert [(r.a, r.b) for r in rows] == [(0.0, 1.0), (0.0, 0.0)]


def _survey(spark, rows):
    cols = list(ahp.QUESTIONS)
    data = []
    for i, vals in enumerate(rows):
        lrfm = list(vals) + ["Netral"] * (6 - len(vals))
        data.append((i, "p", *lrfm[:6], "Netral", "Netral", "Netral"))
    return spark.createDataFrame(data, "row_seq bigint, panel string, " + ", ".join(f"{c} string" for c in cols))


def test_ahp_three_criteria(spark):
    cols = list(ahp.QUESTIONS)
    base = {c: "Netral" for c in cols}
    base.update({"p_r_f": "2", "p_r_m": "4", "p_f_m": "2"})
    df = spark.createDataFrame([(1, "p", *[base[c] for c in cols])],
                               "row_seq bigint, panel string, " + ", ".join(f"{c} string" for c in cols))
    row = ahp.ahp_weights(df).filter("context = 'PRODUCT'").first()
    assert (row.w_recency, row.w_frequency, row.w_monetary) == pytest.approx((0.5714, 0.2857, 0.1429), abs=1e-4)
    assert row.cr == pytest.approx(0.0, abs=1e-9) and row.accepted


def test_ahp_consistency_limit(spark):
    cols = list(ahp.QUESTIONS)
    base = {c: "Netral" for c in cols}
    base.update({"p_r_f": "3", "p_r_m": "3", "p_f_m": "3"})
    df = spark.createDataFrame([(1, "p", *[base[c] for c in cols])],
                               "row_seq bigint, panel string, " + ", ".join(f"{c} string" for c in cols))
    row = ahp.ahp_weights(df).filter("context = 'PRODUCT'").first()
    assert (row.w_recency, row.w_frequency, row.w_monetary) == pytest.approx((0.5736, 0.2864, 0.1399), abs=1e-4)
    assert row.cr == pytest.approx(0.1183, abs=1e-4) and row.accepted


def test_ahp_geometric_mean_of_respondents(spark):
    df = _survey(spark, [
        ["Agak Tidak Setuju", "Cukup Tidak Setuju", "Tidak Setuju", "Agak Tidak Setuju", "Cukup Tidak Setuju", "Netral"],
        ["Netral", "Cukup Tidak Setuju", "Sangat Tidak Setuju", "Agak Tidak Setuju", "Agak Tidak Setuju",
         "Agak Tidak Setuju"],
    ])
    row = ahp.ahp_weights(df).filter("context = 'LRFM'").first()
    got = (row.w_length, row.w_recency, row.w_frequency, row.w_monetary)
    assert got == pytest.approx((0.1036, 0.1585, 0.3096, 0.4283), abs=1e-4)
    assert row.cr == pytest.approx(0.0021, abs=1e-4) and row.respondents == 2


def test_judgement_numbers(spark):
    df = spark.createDataFrame([(" Sangat Setuju ",), ("setuju",), ("0.5",), ("1/3",), ("7",), (None,)], "a string")
    got = [r[0] for r in df.select(ahp.judgement_ratio(F.col("a"))).collect()]
    assert got == [5.0, 1.0, 1.0, 1.0, 7.0, 1.0]


def test_clv_recency_is_a_benefit(spark):
    z = spark.createDataFrame([(1, 0.0, 1.0, 0.0, 0.0), (2, 0.0, 100.0, 0.0, 0.0)],
                              "member_id bigint, z_length double, z_recency double, z_frequency double, z_monetary double")
    w = {"w_length": 0.25, "w_recency": 0.25, "w_frequency": 0.25, "w_monetary": 0.25}
    got = [r.clv for r in scoring.clv_score(z, w).orderBy("member_id").collect()]
    assert got == [0.0, 0.25]


def test_saw(spark):
    rfm = spark.createDataFrame([(3, 0, 1, 0, 10, 100.0), (3, 0, 2, 10, 5, 300.0), (3, 0, 3, 5, 0, 200.0)],
                                "k_value int, cluster_id int, service_id bigint, recency bigint, frequency bigint, "
                                "monetary double")
    w = {"w_length": 0.0, "w_recency": 0.2, "w_frequency": 0.3, "w_monetary": 0.5}
    got = [r.saw for r in scoring.saw_score(rfm, w).orderBy("service_id").collect()]
    assert got == pytest.approx([0.5, 0.65, 0.35])


def test_adaptive_discount(spark):
    seg = spark.createDataFrame([(3, 1, 1), (3, 2, 1), (3, 3, 1), (3, 4, 0)],
                                "k_value int, member_id bigint, cluster_id int")
    clv = spark.createDataFrame([(1, 0.2), (2, 0.5), (3, 0.8), (4, 0.3)], "member_id bigint, clv double")
    bands = scoring.discount_bands(seg)
    got = {r.member_id: r.discount for r in scoring.adaptive_discount(seg, clv, bands).collect()}
    assert got == {1: 10.0, 2: 15.0, 3: 20.0, 4: 2.5}
