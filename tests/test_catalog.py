"""Catalogue rules on small rows, and variant grouping against a direct greedy walk over the similar-service pairs."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from segmentkit.operators import catalog as K
from segmentkit.plans import catalog
from segmentkit.sources.tables import Tables


def greedy_groups(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """Walk ids in ascending order; an unclaimed id leads and claims its later unclaimed partners."""
    partners: dict[int, set[int]] = {}
    for a, b in pairs:
        partners.setdefault(a, set()).add(b)
        partners.setdefault(b, set()).add(a)
    claimed: dict[int, int] = {}
    for sid in sorted(partners):
        if sid in claimed:
            continue
        members = [p for p in sorted(partners[sid]) if p > sid and p not in claimed]
        if members:
            claimed[sid] = sid
            for m in members:
                claimed[m] = sid
    return claimed


def test_group_variants_matches_greedy_walk(spark, sf_mid):
    pairs = [(r.service_id_a, r.service_id_b) for r in catalog.run_similar_services(spark, sf_mid).collect()]
    got = {r.service_id: r.leader_id for r in catalog.run_group_variants(spark, sf_mid).collect()}
    assert got == greedy_groups(pairs)


def test_greedy_walk_is_not_transitive():
    assert greedy_groups([(1, 2), (2, 3)]) == {1: 1, 2: 1}


def test_rounds_follow_the_sequential_walk(spark):
    import random

    from segmentkit.operators import catalog as K

    # A chain where a later leader must not take a node that an earlier one claims first.
    graphs = [[(1, 2), (2, 3), (3, 5), (4, 5)]]
    rng = random.Random(7)
    for _ in range(6):
        n = rng.randint(4, 14)
        graphs.append(sorted({tuple(sorted(rng.sample(range(1, n + 1), 2))) for _ in range(rng.randint(2, 3 * n))}))
    for pairs in graphs:
        edges = spark.createDataFrame(pairs, "service_id_a long, service_id_b long")
        got = {r.service_id: r.leader_id for r in K.greedy_groups(edges).collect()}
        assert got == greedy_groups(pairs), pairs


def test_missing_parents_take_the_first_variants_values(spark):
    services = spark.createDataFrame(
        [(1, 11, "Swim", 80.0, False, "old", 30, None, None, None, None), (2, 12, "Swim", 80.0, False, None, 30, None, None, None, None)],
        "service_id long, erp_item_id long, item_name string, retail_price double, is_addon boolean, description string, "
        "duration int, category_name string, master_service_id long, created_at timestamp, deleted_at timestamp")
    rows = [(1, "5", "Gym", "Long", "x", "200000", "long one", "60"), (2, "6", "Gym", "Short", "x", "100000", "short one", "30"),
            (3, "7", "Swim", None, "x", "90000", "new", "45")]
    export = spark.createDataFrame(
        [(*r, r[-1], None) for r in rows], "row_seq long, item_id string, item_name string, variant_name string, treatment_name string, "
        "retail_price string, description string, duration string, duration_minutes string, group_name string")
    actions, after = K.sync_catalog(services, export, F.lit("2026-01-01").cast("timestamp"))
    found = {r.item_name: r for r in after.filter("deleted_at IS NULL").collect()}
    assert set(found) == {"Swim", "Gym", "Gym Long", "Gym Short"}
    assert (found["Gym"].retail_price, found["Gym"].description) == (200000.0, "long one")
    assert found["Gym Short"].master_service_id == found["Gym Long"].master_service_id == found["Gym"].service_id
    assert (found["Swim"].service_id, found["Swim"].retail_price) == (1, 90000.0)
    assert {(r.service_id, r.action) for r in actions.collect() if r.item_name == "Swim"} == {(1, "updated"), (2, "tombstoned")}


def test_similarity_of_long_names_counts_frequent_characters(spark):
    long = "ab " * 90
    frame = spark.createDataFrame([(long, long + "x")], "a string, b string")
    assert frame.select(K.matching_ratio("a", "b")).first()[0] > 0.99


def plain_score(a, b, places):
    """The score of two made-up or given services by the rules, one pair at a time."""
    from difflib import SequenceMatcher

    one, two = (r.item_name.lower().strip() for r in (a, b))
    if [k in one for k in K.VARIANT_KEYWORDS] != [k in two for k in K.VARIANT_KEYWORDS] or re.findall("[0-9]+", one) != re.findall("[0-9]+", two):
        return 0.1
    words = [{w[:-1] if len(w) > 2 and w.endswith("s") else w for w in name.split() if w not in places} for name in (one, two)]
    if words[0] == words[1]:
        return 0.99
    bonus = 0.15 if any(p in name for p in places for name in (one, two)) else 0.0
    return min(SequenceMatcher(None, one, two, autojunk=False).ratio() + bonus, 0.99)


def test_similar_services_match_all_pairs(spark, sf_mid):
    tables = Tables(spark, sf_mid)
    places = K.place_words(tables.branch_site)
    rows = sorted(K.similarity_candidates(tables.service).collect(), key=lambda r: r.service_id)
    want = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a.is_addon == b.is_addon and (score := plain_score(a, b, places)) >= 0.85:
                want[a.service_id, b.service_id] = round(score, 9)
    found = K.similar_services(tables.service, tables.branch_site).collect()
    assert {(r.service_id_a, r.service_id_b): round(r.score, 9) for r in found} == want


def test_shared_characters_are_counted_with_repeats(spark):
    made = [("banana", "bandana"), ("aab", "abb"), ("", "a"), ("x\ny1", "1\nyx"), ("spa 11", "spa 1"), ("é漢é", "漢é")]
    frame = spark.createDataFrame(made, "a string, b string")
    found = frame.select("a", "b", F.size(F.array_intersect(K.character_set(F.col("a")), K.character_set(F.col("b")))).alias("n"))
    assert {(r.a, r.b): r.n for r in found.collect()} == {(a, b): (Counter(a) & Counter(b)).total() for a, b in made}
