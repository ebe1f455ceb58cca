"""Rules, rankings and reports on small made-up baskets, against plain Python."""

from itertools import combinations

import numpy as np
import pytest

from segmentkit.operators import baskets as B
from segmentkit.operators import scoring

KEYS = ["k_value", "cluster_id"]
RULES = "k_value int, cluster_id int, antecedent array<string>, consequent array<string>, support double, confidence double, lift double, rank int"
SERVICES = "service_id long, item_name string, master_service_id long, deleted_at string"


def test_segment_rules_match_all_splits(spark):
    rng = np.random.default_rng(11)
    rows = [(3, int(c), sorted(rng.permutation(list("abcde"))[:rng.integers(2, 5)].tolist())) for c in rng.integers(0, 2, 60)]
    frame = spark.createDataFrame(rows, "k_value int, cluster_id int, items array<string>")
    found = B.association_rules(B.frequent_itemsets(frame, 0.2, by=KEYS), by=KEYS).collect()
    want = {}
    for cluster in (0, 1):
        held = [set(items) for _, c, items in rows if c == cluster]
        n = len(held)

        def count(names, held=held):
            return sum(set(names) <= basket for basket in held)

        for size in range(2, 6):
            for items in combinations("abcde", size):
                if count(items) < 0.2 * n:
                    continue
                for left in range(1, size):
                    for a in combinations(items, left):
                        c = tuple(x for x in items if x not in a)
                        lift = n * count(items) / (count(a) * count(c))
                        if lift >= 1:
                            want[cluster, a, c] = (count(items) / n, count(items) / count(a), lift)
    assert {(r.cluster_id, tuple(r.antecedent), tuple(r.consequent)): (r.support, r.confidence, r.lift) for r in found} == \
        {key: pytest.approx(value) for key, value in want.items()}
    for cluster in (0, 1):
        ranked = sorted((r for r in found if r.cluster_id == cluster), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        order = [(-r.lift, ", ".join(r.antecedent), ", ".join(r.consequent)) for r in ranked]
        assert order == sorted(order)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([
        (3, 0, ["a"], ["b"], 0.5, 0.6, 2.0, 1), (3, 0, ["a", "b"], ["c"], 0.4, 0.5, 1.5, 2), (3, 0, ["a", "c"], ["b"], 0.3, 0.4, 1.2, 3),
        (3, 1, ["b"], ["gone"], 0.3, 0.4, 1.1, 1), (2, 0, ["c"], ["a", "d"], 0.3, 0.4, 1.0, 1)], RULES)


@pytest.fixture(scope="module")
def services(spark):
    return spark.createDataFrame([(1, "a", None, None), (2, "b", None, None), (3, "b", 2, None), (4, "c", None, None), (5, "d", 4, None),
                                  (6, "gone", None, "2026-01-01"), (7, "a", None, "2026-01-01")], SERVICES)


def test_rules_that_hit_the_best_services(spark, rules):
    top = spark.createDataFrame([(3, 0, "b", 5), (3, 0, "c", 6), (2, 0, "d", 1)], "k_value int, cluster_id int, item_name string, rank int")
    kept = {(r.k_value, r.cluster_id, r["rank"]) for r in B.rules_hitting_top(rules, top, n=5).collect()}
    assert kept == {(3, 0, 1), (3, 0, 3), (2, 0, 1)}  # ranks keep their gaps


def test_recommendations_and_their_report(spark, rules, services):
    found = B.resolve_rule_ids(rules, services)
    got = {(r.k_value, r.cluster_id, r.rank_n): (r.antecedent_ids, r.consequent_ids) for r in found.collect()}
    assert got == {(3, 0, 1): ([1], [2, 3]), (3, 0, 2): ([1, 2, 3], [4]), (3, 0, 3): ([1, 4], [2, 3]), (2, 0, 1): ([4], [1, 5])}
    labels = spark.createDataFrame([(3, 0, "Regulars")], "k_value int, cluster_id int, group_name string")
    report = {(r.k_value, r.rank_n): (r.group_name, r.antecedents, r.consequents, r.bundle_text) for r in B.bundle_report(found, services, labels).collect()}
    assert report[3, 2] == ("Regulars", "a, b", "c", "{a, b, c}") and report[2, 1] == (None, "c", "a, d", "{c, a, d}")


def test_rule_edges_keep_the_lowest_lift(rules):
    assert {tuple(r) for r in B.rule_edges(rules).collect()} == {("a", "b", 1.2), ("a", "c", 1.5), ("b", "gone", 1.1), ("c", "a", 1.0)}


def test_ranks_and_variant_scores(spark, services):
    saw = spark.createDataFrame([(3, 0, 2, 0.9), (3, 0, 1, 0.5), (3, 0, 4, 0.5), (3, 1, 3, 0.1), (3, 1, 2, 0.7), (3, 1, 6, 0.8)],
                                "k_value int, cluster_id int, service_id long, saw double")
    ranked = scoring.top_services(saw, top_n=2)
    assert {(r.cluster_id, r.service_id): (r["rank"], r.is_top) for r in ranked.collect()} == {
        (0, 2): (1, True), (0, 1): (2, True), (0, 4): (3, False), (1, 6): (1, True), (1, 2): (2, True), (1, 3): (3, False)}
    scores = {(r.cluster_id, r.service_id): (r.saw, r["rank"], r.source) for r in scoring.variant_scores(ranked, services).collect()}
    assert scores == {(0, 1): (0.5, 2, "self"), (0, 2): (0.9, 1, "self"), (0, 3): (0.9, 1, "variant"), (0, 4): (0.5, 3, "self"),
                      (0, 5): (0.5, 3, "variant"), (1, 2): (0.7, 2, "self"), (1, 3): (0.1, 3, "self")}


def test_discount_lookup(spark):
    known = spark.createDataFrame([(3, 1, 12.5), (2, 1, 3.0), (2, 2, 4.0)], "k_value int, member_id long, discount double")
    asked = spark.createDataFrame([(1,), (1,), (2,), (9,)], "member_id long")
    assert {tuple(r) for r in scoring.discount_lookup(known, asked).collect()} == {(1, 12.5), (2, 0.0), (9, 0.0)}
