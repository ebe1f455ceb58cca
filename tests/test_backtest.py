"""Backtest of stored rules against a plain loop over rules, members and baskets."""

from collections import defaultdict

from pyspark.sql import functions as F

from segmentkit.operators import backtest
from segmentkit.plans import bundles
from segmentkit.sources.tables import Tables


def plain_backtest(t, baskets):
    services = {r.service_id: r for r in t.service.collect()}
    runs = defaultdict(dict)
    for r in sorted(t.member_segment.collect(), key=lambda r: r.segment_id):
        runs[r.k_value, r.created_at].setdefault(r.member_id, r.cluster_id)
    visits = {r.visit_id: r for r in t.visit.collect()}
    sides = defaultdict(lambda: defaultdict(list))
    for r in t.bundle_rule_service.collect():
        sides[r.rule_id][r.side].append(r.service_id)
    found = {}
    for rule in t.bundle_rule.collect():
        a, c = sides[rule.rule_id]["antecedent"], sides[rule.rule_id]["consequent"]
        if not a or not c or not all(s in services for s in a + c):
            continue
        a, c = ({services[services[s].master_service_id or s].item_name for s in ids} for ids in (a, c))
        stored = [at for k, at in runs if k == rule.k_value and at <= rule.created_at]
        members = runs[rule.k_value, max(stored)] if stored else {}
        sold = [set(b["items"]) for b in baskets if visits[b.visit_id].scheduled_date > rule.created_at
                and members.get(visits[b.visit_id].member_id) == rule.cluster_id]
        n, n_a, n_c, n_both = len(sold), sum(a <= b for b in sold), sum(c <= b for b in sold), sum(a | c <= b for b in sold)
        lift = n * n_both / (n_a * n_c) if n_a * n_c else None
        found[rule.rule_id] = (n, n_both / n if n else None, n_both / n_a if n_a else None, lift,
                               None if lift is None else lift >= 1)
    return found


def test_backtest_matches_a_plain_loop(spark, sf_small):
    t = Tables(spark, sf_small)
    want = plain_backtest(t, bundles.run_session_baskets(spark, sf_small).collect())
    found = {r.rule_id: tuple(r)[1:] for r in bundles.run_rule_backtest(spark, sf_small).collect()}
    assert found == want and any(row[3] for row in want.values())


def test_sides_of_odd_rules(spark):
    rules = spark.createDataFrame([(i, 3, 0) for i in range(5)], "rule_id long, k_value int, cluster_id int").withColumn(
        "created_at", F.timestamp_seconds(F.lit(0)))
    services = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 99), (4, "d", None)],
                                     "service_id long, item_name string, master_service_id long")
    links = [(0, "antecedent", 2), (0, "antecedent", 1), (0, "consequent", 4), (1, "antecedent", 1), (2, "antecedent", 1),
             (2, "consequent", 50), (3, "antecedent", 3), (3, "consequent", 4)]
    sides = backtest.rule_sides(rules, spark.createDataFrame(links, "rule_id long, side string, service_id long"), services)
    assert {r.rule_id: (r.antecedent, r.consequent) for r in sides.collect()} == {0: (["a"], ["d"]), 3: (None, ["d"])}
