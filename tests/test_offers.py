"""Member offers against a plain loop over members, rules and services."""

import numpy as np

from segmentkit.operators import offers
from segmentkit.plans import bundles
from segmentkit.plans.context import Job

NAMES = list("abcdefgh")


def plain_offer(names, rules, ranked):
    for _, antecedent, consequent in sorted(rules):
        if set(antecedent) <= names and not set(consequent) & names:
            return True, consequent
    return False, next(([name] for _, name in sorted(ranked) if name not in names), [])


def test_offers_match_a_plain_loop(spark):
    rng = np.random.default_rng(6)
    members = [(i, int(rng.integers(3))) for i in range(120)]
    bought = {i: set(rng.permutation(NAMES)[:rng.integers(0, 9)].tolist()) for i, _ in members}
    bought[0], bought[1] = set(NAMES), set()
    rules = []
    for cluster in range(2):  # the last cluster has none
        for rank in range(1, 26, 2):
            both = rng.permutation(NAMES)[:4].tolist()
            cut = int(rng.integers(1, 4))
            rules.append((cluster, rank, sorted(both[:cut]), sorted(both[cut:])))
    ranked = [(c, name, int(r)) for c in range(3) for name, r in zip(NAMES, rng.permutation(8) + 1, strict=True)]
    ranked.append((0, NAMES[0], 9))  # two services of one name
    found = offers.member_offers(
        spark.createDataFrame(members, "member_id long, cluster_id int"),
        spark.createDataFrame([(i, sorted(names)) for i, names in bought.items() if names], "member_id long, names array<string>"),
        spark.createDataFrame(rules, "cluster_id int, rank int, antecedent array<string>, consequent array<string>"),
        spark.createDataFrame(ranked, "cluster_id int, item_name string, rank int"),
        spark.createDataFrame([(i, i / 10) for i, _ in members], "member_id long, discount double")).collect()
    assert len(found) == len(members)
    clusters = dict(members)
    for row in found:
        cluster = clusters[row.member_id]
        want = plain_offer(bought[row.member_id], [r[1:] for r in rules if r[0] == cluster],
                           [(rank, name) for c, name, rank in ranked if c == cluster])
        assert (row.is_bundle, row.offer) == want and row.discount == row.member_id / 10


def test_stored_offers_match_the_tables(spark, sf_small):
    """Over the test tables, with rules, ranks and purchases read back from the other jobs."""
    found = bundles.run_member_offers(spark, sf_small).collect()
    job = Job(spark, sf_small)
    rules = bundles.top_service_rules(job).filter("k_value = 3").collect()
    ranked = bundles._top_with_names(job).filter("k_value = 3").collect()
    bought = {r.member_id: set(r.names) for r in offers.bought_names(job.t.visit, job.t.visit_line, job.t.service).collect()}
    live = {r.member_id for r in job.t.live("member").collect()}
    clusters = {r.member_id: r.cluster_id for r in job.band_segments.filter("k_value = 3").collect() if r.member_id in live}
    assert {r.member_id: r.cluster_id for r in found} == clusters
    for row in found:
        want = plain_offer(bought.get(row.member_id, set()),
                           [(r["rank"], r.antecedent, r.consequent) for r in rules if r.cluster_id == row.cluster_id],
                           [(r["rank"], r.item_name) for r in ranked if r.cluster_id == row.cluster_id and r.item_name])
        assert (row.is_bundle, row.offer) == want
    other = bundles.run_member_offers(spark, sf_small, k_value=2).count()
    stored = job.store.read("member_offers")
    assert stored.groupBy("k_value").count().orderBy("k_value").collect() == [(2, other), (3, len(found))]
    assert stored.select("offer_id").distinct().count() == other + len(found)
