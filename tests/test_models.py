"""Cluster validity, fuzzy c-means, rank tests, rules and catalogue grouping on known cases."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentkit.operators import baskets, catalog, clustering, profiling
from segmentkit.operators.ordering import exact_percentiles

ONE_AXIS = ("z_length", "z_recency", "z_frequency", "z_monetary")


def _points(spark, values, labels, k=2):
    rows = [(k, i + 1, lab, float(v), 0.0, 0.0, 0.0) for i, (v, lab) in enumerate(zip(values, labels))]
    return spark.createDataFrame(rows, "k_value int, member_id bigint, cluster_id int, " +
                                 ", ".join(f"{c} double" for c in ONE_AXIS))


def test_silhouette_and_dbi(spark):
    pts = _points(spark, [0, 1, 4, 6], [0, 0, 1, 1])
    assert clustering.silhouette(pts).first().silhouette == pytest.approx(0.6537, abs=1e-4)
    assert clustering.davies_bouldin(pts).first().davies_bouldin == pytest.approx(0.3333, abs=1e-4)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    lab = (x[:, 0] > 0).astype(int) + (x[:, 1] > 1).astype(int)
    rows = [(3, i, int(lab[i]), *map(float, x[i])) for i in range(60)]
    pts = spark.createDataFrame(rows, "k_value int, member_id bigint, cluster_id int, " +
                                ", ".join(f"{c} double" for c in ONE_AXIS))
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(60):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    got = clustering.silhouette_per_anchor(pts, pts, block_rows=7).groupBy().avg("s").first()[0]
    assert got == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_fuzzy_cmeans_two_clusters(spark):
    pts = _points(spark, [0, 1, 4, 6], [0, 0, 0, 0]).drop("k_value", "cluster_id")
    centres = clustering.fuzzy_cmeans_fit(pts, [2], order_col="z_length")[2]
    assert [c[0] for c in centres] == pytest.approx([0.5130, 5.0582], abs=1e-3)
    mem = clustering.fuzzy_memberships(pts, centres)
    v = clustering.fuzzy_validity(mem).first()
    assert (v.fpc, v.pe) == pytest.approx((0.9355, 0.1376), abs=1e-3)


def test_kmeans_is_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(0, 0.3, (30, 4)), rng.normal(3, 0.3, (30, 4))])
    pts = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                                "member_id bigint, " + ", ".join(f"{c} double" for c in ONE_AXIS))
    centres = clustering.kmeans_fits(pts, ONE_AXIS, [2])[2]
    lab = clustering.assign_clusters(pts, ONE_AXIS, centres)
    means = lab.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in ONE_AXIS]).orderBy("cluster_id").collect()
    for r, c in zip(means, centres):
        assert [r[k] for k in ONE_AXIS] == pytest.approx(c, abs=1e-9)


def test_kruskal_wallis(spark):
    groups = {0: [1, 2, 2], 1: [2, 3, 4], 2: [5, 6, 6]}
    rows = [(3, g, float(v), 0.0, 0.0, 0.0) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k_value int, cluster_id int, length double, recency double, "
                                     "frequency double, monetary double")
    r = clustering.kruskal_wallis(df, features=("length",)).first()
    assert r.h == pytest.approx(6.7710, abs=1e-4)
    assert r.p_value == pytest.approx(0.0339, abs=1e-4)
    assert r.significant and r.status == "ok"


def test_chi2_tail_odd_dof(spark):
    df = spark.createDataFrame([(3.0,)], "x double")
    p = df.select(clustering.chi2_upper_tail(F.col("x"), 1)).first()[0]
    assert p == pytest.approx(math.erfc(math.sqrt(1.5)), abs=1e-6)


def test_itemsets_and_rules(spark):
    data = [["A", "B", "C"], ["A", "B", "C"], ["A", "B"], ["C", "D"], ["D", "E"]]
    b = spark.createDataFrame([(i, d) for i, d in enumerate(data)], "visit_id int, items array<string>")
    sets = baskets.frequent_itemsets(b, 0.4)
    assert sets.count() == 8
    rules = baskets.association_rules(sets)
    assert rules.count() == 12
    r = rules.filter((F.col("antecedent") == F.array(F.lit("A"))) &
                     (F.col("consequent") == F.array(F.lit("B"), F.lit("C")))).first()
    assert (r.confidence, r.lift) == pytest.approx((0.6667, 1.6667), abs=1e-4)


def test_rules_are_ranked_across_tasks(spark):
    data = [["A", "B", "C"], ["A", "B", "C"], ["A", "B"], ["C", "D"], ["D", "E"]]
    b = spark.createDataFrame([(i, d) for i, d in enumerate(data)], "visit_id int, items array<string>")
    rules = baskets.association_rules(baskets.frequent_itemsets(b, 0.4))
    assert "row_number" not in rules._jdf.queryExecution().toString()
    found = sorted(rules.collect(), key=lambda r: (-r.lift, ", ".join(r.antecedent), ", ".join(r.consequent)))
    assert [r["rank"] for r in found] == list(range(1, 13))
    assert rules.columns == ["antecedent", "consequent", "support", "confidence", "lift", "rank"]


def test_skew_and_kurtosis(spark):
    df = spark.createDataFrame([("t", "c", float(v)) for v in [1, 2, 3, 4, 100]], "table_name string, column_name string, x double")
    r = profiling.outlier_report(df).first()
    assert (r.skew, r.kurtosis) == pytest.approx((2.2324, 4.9869), abs=1e-4)
    assert r.p99 == pytest.approx(96.16, abs=1e-6)
    assert r.outlier_pct == pytest.approx(20.0) and r.severity == "HIGH"


def test_exact_percentiles(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 10.0, 7.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, x double")
    r = exact_percentiles(df, ["g"], "x", {"q1": 0.25, "median": 0.5, "p99": 0.99}).first()
    assert (r.q1, r.median, r.p99) == pytest.approx(tuple(np.percentile(vals, [25, 50, 99])))


SERVICE = ("service_id bigint, erp_item_id bigint, item_name string, retail_price double, is_addon boolean, "
           "description string, duration int, category_name string, master_service_id bigint, "
           "created_at timestamp, deleted_at timestamp")


def _services(spark, names):
    return spark.createDataFrame([(i + 1, None, n, 100.0, False, None, None, None, None, None, None)
                                  for i, n in enumerate(names)], SERVICE)


def _branches(spark):
    return spark.createDataFrame([(1, "Solo", "Solo", ["solo"], 1), (2, "Jogja", "Jogja", ["jogja"], 2)],
                                 "location_id bigint, branch_name string, city string, aliases array<string>, "
                                 "alias_rank int")


@pytest.mark.parametrize("a,b,score", [("Kids Swim Solo", "Swim Kid Jogja", 0.99),
                                       ("baby swim solo", "baby gym solo", 0.9648)])
def test_similar_pairs(spark, a, b, score):
    got = catalog.similar_services(_services(spark, [a, b]), _branches(spark)).collect()
    assert len(got) == 1 and got[0].score == pytest.approx(score, abs=1e-4)


@pytest.mark.parametrize("a,b", [("Package 1", "Package 2"), ("baby swim", "baby gym")])
def test_dissimilar_pairs(spark, a, b):
    assert catalog.similar_services(_services(spark, [a, b]), _branches(spark)).count() == 0


def test_greedy_groups_are_not_transitive(spark):
    edges = spark.createDataFrame([(1, 2, 0.9), (2, 3, 0.9)], "service_id_a bigint, service_id_b bigint, score double")
    got = sorted((r.service_id, r.leader_id) for r in catalog.greedy_groups(edges).collect())
    assert got == [(1, 1), (2, 1)]


def test_greedy_groups_match_sequential_walk(spark):
    rng = np.random.default_rng(11)
    pairs = {(int(a), int(b)) for a, b in rng.integers(1, 40, size=(70, 2)) if a < b}
    edges = spark.createDataFrame([(a, b, 0.9) for a, b in sorted(pairs)],
                                  "service_id_a bigint, service_id_b bigint, score double")
    claimed, expected = set(), {}
    nodes = sorted({n for p in pairs for n in p})
    for n in nodes:
        if n in claimed:
            continue
        members = [m for m in nodes if m > n and m not in claimed and (n, m) in pairs]
        if members:
            expected[n] = n
            for m in members:
                expected[m] = n
                claimed.add(m)
        claimed.add(n)
    got = {r.service_id: r.leader_id for r in catalog.greedy_groups(edges).collect()}
    assert got == expected


def test_fuzzy_cmeans_is_a_fixed_point(spark, sf_small):
    from segmentkit.plans import segments
    from segmentkit.plans.context import Job

    got = segments.run_fuzzy_cmeans(spark, sf_small).toPandas().sort_values("member_id")
    z = Job(spark, sf_small).z_fit.toPandas().set_index("member_id").loc[got.member_id.to_numpy()]
    x = z[list(clustering.Z_COLS)].to_numpy()
    u = np.vstack(got.memberships.to_numpy())
    assert u.shape[1] == 3 and np.allclose(u.sum(axis=1), 1.0)
    w = u * u
    centres = (w.T @ x) / w.sum(axis=0)[:, None]
    inv = 1.0 / np.maximum(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), np.finfo(float).eps ** 2)
    nxt = inv / inv.sum(axis=1, keepdims=True)
    assert np.sqrt(((nxt - u) ** 2).sum()) < 1e-5
    assert (got.label.to_numpy() == u.argmax(axis=1)).all()
    # clusters are numbered by ascending monetary centre
    assert np.all(np.diff(centres[:, 3]) > 0)


def test_silhouette_and_davies_bouldin_match_brute_force(spark, sf_small):
    from segmentkit.plans import segments
    from segmentkit.plans.context import Job

    job = Job(spark, sf_small)
    pts = job.segment_points.toPandas()
    sil = {r.k_value: r.silhouette for r in segments.run_silhouette(spark, sf_small).collect()}
    dbi = {r.k_value: r.davies_bouldin for r in segments.run_davies_bouldin(spark, sf_small).collect()}
    for k, part in pts.groupby("k_value"):
        x = part[list(clustering.Z_COLS)].to_numpy()
        lab = part["cluster_id"].to_numpy()
        d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
        s = []
        for i in range(len(x)):
            own = lab == lab[i]
            if own.sum() <= 1:
                s.append(0.0)
                continue
            a = d[i, own].sum() / (own.sum() - 1)
            b = min(d[i, lab == c].mean() for c in np.unique(lab) if c != lab[i])
            s.append((b - a) / max(a, b))
        assert sil[k] == pytest.approx(np.mean(s), abs=1e-9)
        cs = np.unique(lab)
        cent = np.array([x[lab == c].mean(axis=0) for c in cs])
        scat = np.array([np.sqrt(((x[lab == c] - cent[j]) ** 2).sum(axis=1)).mean() for j, c in enumerate(cs)])
        worst = [max((scat[i] + scat[j]) / np.sqrt(((cent[i] - cent[j]) ** 2).sum())
                     for j in range(len(cs)) if j != i) for i in range(len(cs))]
        assert dbi[k] == pytest.approx(np.mean(worst), abs=1e-9)


def test_sampled_silhouette_error_shrinks_to_zero(spark):
    rng = np.random.default_rng(3)
    s = rng.uniform(-1, 1, 500)
    values = spark.createDataFrame([(2, i, float(v)) for i, v in enumerate(s)], "k_value int, member_id long, s double")
    got = {r.anchors: r for r in clustering.sampled_silhouette_error(values, [50, 500, 1000]).collect()}
    assert got[50].error_bound == pytest.approx(3 * s.std() * np.sqrt(450 / (50 * 499)))
    assert got[50].abs_error == pytest.approx(abs(got[50].sampled_silhouette - s.mean())) and got[50].abs_error > 0
    assert got[500].abs_error == got[500].error_bound == got[1000].error_bound == 0
    needed = clustering.anchors_needed(values, 0.1).first().anchors

    def bound(n):
        return 3 * s.std() * np.sqrt((500 - n) / (n * 499))
    assert bound(needed) <= 0.1 < bound(needed - 1)


def test_manual_labels_need_a_map(spark):
    with pytest.raises(ValueError):
        clustering.label_clusters_manually(None, None, None, {})


def test_distance_sums_over_several_runs_of_points():
    rng = np.random.default_rng(5)
    anchors, points = rng.normal(size=(11, 3)), rng.normal(size=(9_000, 3))
    labels = np.c_[rng.integers(0, 2, 9_000), rng.integers(1, 5, 9_000)]
    labels[labels[:, 1] == 1, 1] = -1  # in no cluster of the second segmentation

    def packed(x, clusters):
        return pa.array([[{"member_id": i, "at": 0, "x": list(p), "labels": list(map(int, c))}
                         for i, (p, c) in enumerate(zip(x, clusters, strict=True))]])
    rows = pa.table({"anchors": packed(anchors, labels[:11]), "points": packed(points, labels)})
    found = clustering._tile(rows, 5).to_pandas()
    distances = np.sqrt(((anchors[:, None] - points[None]) ** 2).sum(axis=2))
    for cluster in range(5):
        np.testing.assert_allclose(found[f"s{cluster}"], distances[:, (labels == cluster).any(axis=1)].sum(axis=1))


def test_silhouette_in_blocks_of_close_members_matches_one_block(spark):
    rng = np.random.default_rng(4)
    rows = [(2, i, int(x[0] > 0), *map(float, x)) for i, x in enumerate(rng.normal(size=(400, 4)).round(1))]
    points = spark.createDataFrame(rows, "k_value int, member_id bigint, cluster_id int, " +
                                   ", ".join(f"{c} double" for c in ONE_AXIS))
    blocks, whole = ({r.member_id: r.s for r in clustering.silhouette_per_anchor(points, points, block_rows=n).collect()}
                     for n in (50, 1_000))
    assert blocks == pytest.approx(whole, abs=1e-9) and len(blocks) == 400
