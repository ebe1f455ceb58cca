"""Churn labels against a plain loop; probabilities on members whose habits decide, and on one-sided tables."""

import datetime as dt

import numpy as np

from segmentkit.operators import churn
from segmentkit.plans import customers, segments
from segmentkit.plans.context import Job

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
VISIT = ("visit_id long, member_id long, scheduled_date timestamp, total_price double, status string, created_at timestamp, "
         "deleted_at timestamp")


def tables(spark, days_ago):
    rows = [(i, m, NOW - dt.timedelta(days=float(d)), 10.0, "PAID", NOW, None) for i, (m, d) in enumerate(days_ago)]
    return spark.createDataFrame(rows, VISIT), spark.createDataFrame([], "visit_id long, status string, deleted_at timestamp")


def test_labels_and_features_stop_at_the_cut_off(spark):
    found = {r.member_id: r for r in churn.churn_labels(*tables(spark, [
        (1, 0), (1, 200), (1, 230), (2, 180), (2, 181), (3, 179.5), (4, 400)])).collect()}
    assert {m: r.churned for m, r in found.items()} == {1: False, 2: True, 4: True}
    assert tuple(found[1][:5]) == (1, 30, 20, 2, 20.0) and tuple(found[2][:5]) == (2, 1, 0, 2, 20.0)


def test_probabilities_come_from_other_members(spark):
    rng = np.random.default_rng(8)
    rows = []
    for member in range(600):
        keen = member % 2 == 0
        for _ in range(int(rng.integers(4, 12)) if keen else 1):
            rows.append((member, 181 + rng.integers(1, 300)))
        if rng.random() < (0.9 if keen else 0.2):
            rows.append((member, rng.integers(0, 170)))
    rows.append((0, 0))
    labelled = churn.churn_labels(*tables(spark, rows)).cache()
    scored = churn.cross_fitted(labelled).cache()
    quality = churn.churn_quality(scored).first()
    assert scored.count() == quality.members == 600
    assert abs(quality.mean_probability - quality.churned_share) < 0.03 and quality.ranking > 0.8
    flipped = labelled.withColumn("churned", churn.F.when(churn.F.col("member_id") == 1, ~churn.F.col("churned")).otherwise(
        churn.F.col("churned")))
    own = [frame.filter("member_id = 1").first().churn_probability for frame in (scored, churn.cross_fitted(flipped))]
    assert own[0] == own[1]


def test_one_label_and_no_members(spark):
    assert [r.churn_probability for r in churn.cross_fitted(churn.churn_labels(*tables(spark, [(1, 0), (1, 200)]))).collect()] == [0.0]
    both = churn.churn_labels(*tables(spark, [(m, 200) for m in range(20)] + [(99, 0)]))
    assert {(r.churned, r.churn_probability) for r in churn.cross_fitted(both).collect()} == {(True, 1.0)}
    assert churn.cross_fitted(churn.churn_labels(*tables(spark, []))).count() == 0


def test_scores_fill_the_stored_segments(spark, sf_small):
    segments.run_customer_segments(spark, sf_small)
    found = customers.run_churn_prediction(spark, sf_small)
    job = Job(spark, sf_small)
    likely = {r.member_id: r.churn_probability >= 0.5 for r in job.store.read("churn_scores").collect()}
    stored = job.store.read("customer_segments").collect()
    assert found.count() and stored and all(r.is_churn == likely[r.member_id] for r in stored)
    assert len(set(likely.values())) == 2
