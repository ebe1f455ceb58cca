"""Percentiles, ranks and validity indices on sizes and values where they are easy to get wrong."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentkit.operators import catalog, clustering
from segmentkit.operators.ordering import exact_percentiles, numbered
from segmentkit.plans import warehouse
from segmentkit.sources.tables import read_table


def test_percentiles_of_many_distinct_values(spark):
    values = spark.range(120_000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    one = exact_percentiles(values, [], "v", {"median": 0.5, "p99": 0.99}).first()
    assert one["median"] == 59_999.5 and one["p99"] == pytest.approx(np.percentile(np.arange(120_000), 99))
    for row in exact_percentiles(values, ["g"], "v", {"q1": 0.25}).collect():
        assert row["q1"] == pytest.approx(np.percentile(np.arange(row["g"], 120_000, 3), 25))


def test_kruskal_wallis_of_many_values_and_of_one_value(spark):
    values = spark.range(60_000).select(F.lit(2).alias("k_value"), (F.col("id") % 2).cast("int").alias("cluster_id"),
                                        F.col("id").alias("spread"), F.lit(7).alias("constant"))
    rows = {r["feature"]: r for r in clustering.kruskal_wallis(values, ["spread", "constant"]).collect()}
    ranks = np.arange(60_000) + 1
    n, sums = 60_000, [ranks[0::2].sum(), ranks[1::2].sum()]
    expected = 12 / (n * (n + 1)) * sum(float(s) ** 2 / (n / 2) for s in sums) - 3 * (n + 1)
    assert rows["spread"]["h"] == pytest.approx(expected, abs=1e-6)
    assert rows["constant"]["h"] == 0 and not rows["constant"]["significant"]


def test_validity_of_coincident_points_and_of_one_cluster(spark):
    points = spark.createDataFrame([(2, i, i % 2, 1.0, 1.0) for i in range(6)] + [(1, i, 0, float(i), 0.0) for i in range(4)],
                                   "k_value int, member_id long, cluster_id int, x double, y double")
    assert {r["k_value"]: r["silhouette"] for r in clustering.silhouette(points, ["x", "y"]).collect()} == {1: 0.0, 2: 0.0}
    indices = {r["k_value"]: r["davies_bouldin"] for r in clustering.davies_bouldin(points, ["x", "y"]).collect()}
    assert indices == {1: None, 2: None}


def test_equal_word_sets_are_similar_whatever_their_length(spark, sf_mid):
    services, branches = read_table(spark, sf_mid, "service"), read_table(spark, sf_mid, "branch_site")
    features = catalog._features(catalog.similarity_candidates(services), catalog.place_words(branches)).collect()
    expected = {(a["service_id"], b["service_id"]) for a in features for b in features
                if a["service_id"] < b["service_id"] and a["block"] == b["block"] and a["wordset"] == b["wordset"]}
    found = {(r[0], r[1]) for r in catalog.similar_services(services, branches).filter("score = 0.99").collect()}
    assert expected and expected <= found


def test_longest_shared_words():
    assert catalog.longest_shared_words("baby swim and spa".split(), "swim with baby and dad".split()) == ["baby", "and"]
    assert catalog.longest_shared_words(["a"], ["b"]) == []


def test_refresh_chain_keeps_every_steps_changes(spark, sf_small):
    from segmentkit.sources.store import SnapshotStore
    steps = warehouse.run_refresh_chain(spark, sf_small).collect()
    assert [s["status"] for s in steps] == ["ok"] * 8, steps
    store = SnapshotStore.of(spark, sf_small)
    final = {r["service_id"]: r for r in store.read("service").collect()}
    assert store.version("service") >= 3
    for row in store.read("category_assignments").collect():
        assert final[row["service_id"]]["category_name"] == row["category_name"]


def test_row_numbers_have_no_gaps_across_partitions(spark):
    rows = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("v"), F.lit("x").alias("other"))
    got = numbered(rows, ["v"], "place", after=5)
    assert got.columns == ["v", "other", "place"]
    assert got.filter("place != v + 6").count() == 0 and got.count() == 20_000
    assert numbered(rows.limit(0), ["v"], "place").count() == 0
