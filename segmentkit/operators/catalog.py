"""Service catalogue resolution: similar services, greedy variant groups, masters and branches.

The similarity join never compares everything with everything: the cheap tests of the
score (shared add-on flag, the same keyword containments and the same digit runs) are
equalities, so they form a blocking key.  Two names can't match in more characters than
they share, whatever the order, so 2 shared / (len a + len b) is an upper bound of their
ratio.  Each name carries its characters as a set, with repeats numbered, and the JVM drops
all pairs whose bound misses the threshold; none of them could have reached it.  Only the rest
reaches the Ratcliff-Obershelp ratio, computed by a vectorised pandas UDF with the standard
library's ``difflib``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.functions import cleanse as C
from segmentkit.functions.cleanse import utrim
from segmentkit.functions.stats import scalar_fields
from segmentkit.operators.features import master_map
from segmentkit.operators.ordering import numbered
from segmentkit.session import checkpointed
from segmentkit.sources.tables import live

# Words whose presence must agree for two names to be variants of one service.
VARIANT_KEYWORDS = ("bundling", "light", "lite", "bright", "nebu", "massage", "kid", "baby")
MISMATCH_SCORE = 0.10
EQUAL_WORDS_SCORE = 0.99
PLACE_BONUS = 0.15
SCORE_CAP = 0.99
THRESHOLD = 0.85


@F.pandas_udf(T.DoubleType())
def matching_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Ratcliff-Obershelp similarity ratio of two strings (first argument first)."""
    from difflib import SequenceMatcher
    return pd.Series([SequenceMatcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)], dtype="float64")


def longest_shared_words(first: Sequence[str], second: Sequence[str]) -> list[str]:
    """The longest list of words that both names have in the same order."""
    best = [[[] for _ in range(len(second) + 1)] for _ in range(len(first) + 1)]
    for i, left in reversed(list(enumerate(first))):
        for j, right in reversed(list(enumerate(second))):
            if left == right:
                best[i][j] = [left, *best[i + 1][j + 1]]
            else:
                best[i][j] = max(best[i][j + 1], best[i + 1][j], key=len)
    return best[0][0]


@F.pandas_udf(T.StringType())
def shared_words(a: pd.Series, b: pd.Series) -> pd.Series:
    """``longest_shared_words`` of two names, joined by blanks."""
    return pd.Series([" ".join(longest_shared_words(x.split(), y.split())) for x, y in zip(a, b)], dtype="object")


def place_words(branches: DataFrame) -> list[str]:
    """Place aliases of the branch table (a small fixed lookup), longest first."""
    rows = branches.select(F.explode("aliases").alias("a")).distinct().collect()
    return sorted({r["a"].lower() for r in rows if r["a"]}, key=lambda s: (-len(s), s))


def character_set(name: Column) -> Column:
    """The characters of a text, repeats numbered: two such sets share as many entries as the texts share characters."""
    runs = F.regexp_extract_all(F.array_join(F.array_sort(F.split(name, "")), ""), F.lit(r"(?s)((.)\2*)"), 1)
    return F.flatten(F.transform(runs, lambda run: F.transform(
        F.sequence(F.lit(1), F.length(run)), lambda i: F.concat(F.substring(run, 1, 1), i.cast("string")))))


def _features(services: DataFrame, places: Sequence[str]) -> DataFrame:
    name = F.lower(utrim(F.col("item_name")))
    words = F.split(name, r"(?U)\s+")
    words = F.filter(words, lambda w: (w != "") & ~w.isin(*places)) if places else F.filter(words, lambda w: w != "")
    strip_s = F.transform(words, lambda w: F.when((F.length(w) > 2) & w.endswith("s"),
                                                   F.regexp_replace(w, "s$", "")).otherwise(w))
    flags = F.array(*[name.contains(k) for k in VARIANT_KEYWORDS])
    digits = F.regexp_extract_all(name, F.lit(r"(\d+)"), 1)
    has_place = F.lit(False)
    for p in places:
        has_place = has_place | name.contains(p)
    return services.select(
        "service_id", "item_name", "is_addon", name.alias("lname"),
        F.array_sort(F.array_distinct(strip_s)).alias("wordset"),
        F.sha2(F.concat_ws("|", F.col("is_addon").cast("string"), F.to_json(flags), F.to_json(digits)), 256)
        .alias("block"),
        has_place.alias("has_place"),
        F.length(name).alias("len"), character_set(name).alias("characters"))


def similarity_candidates(services: DataFrame) -> DataFrame:
    """Live services without a master and with a non-zero price."""
    return live(services).filter(F.col("master_service_id").isNull() & (F.col("retail_price") != 0))


def similar_services(services: DataFrame, branches: DataFrame, threshold: float = THRESHOLD,
                     place_bonus: float = PLACE_BONUS) -> DataFrame:
    """Pairs (lower id first) of candidate services scoring at least ``threshold``."""
    pairs = _possible_pairs(_features(similarity_candidates(services), place_words(branches)), threshold, place_bonus)
    ratio = matching_ratio(F.col("a_lname"), F.col("b_lname"))
    equal = pairs.filter("same_words").withColumn("score", F.lit(EQUAL_WORDS_SCORE))
    others = pairs.filter("NOT same_words").withColumn("score", F.least(ratio + F.col("bonus"), F.lit(SCORE_CAP)))
    return equal.unionByName(others).filter(F.col("score") >= F.lit(threshold)).select(
        F.col("a_service_id").alias("service_id_a"), F.col("b_service_id").alias("service_id_b"), "score")


def _possible_pairs(feats: DataFrame, threshold: float, place_bonus: float) -> DataFrame:
    """Pairs of a block with equal words, or with enough characters in common to reach ``threshold``."""
    a = feats.select(*[F.col(c).alias(f"a_{c}") for c in feats.columns])
    b = feats.select(*[F.col(c).alias(f"b_{c}") for c in feats.columns])
    bonus = F.when(F.col("a_has_place") | F.col("b_has_place"), F.lit(place_bonus)).otherwise(F.lit(0.0))
    total = F.col("a_len") + F.col("b_len")

    def reaches(shared: Column) -> Column:
        return F.lit(2.0) * shared / total + bonus >= F.lit(threshold)

    same_words = F.col("a_wordset") == F.col("b_wordset")
    by_length = reaches(F.least("a_len", "b_len"))  # cheaper, so it goes first
    by_characters = reaches(F.size(F.array_intersect("a_characters", "b_characters")))
    block = (F.col("a_block") == F.col("b_block")) & (F.col("a_service_id") < F.col("b_service_id"))
    return a.join(b, block & (same_words | (by_length & by_characters))).select(
        "a_service_id", "b_service_id", "a_lname", "b_lname", same_words.alias("same_words"), bonus.alias("bonus"))


def greedy_groups(edges: DataFrame) -> DataFrame:
    """Sequential greedy grouping in id order, computed in parallel rounds.

    The sequential walk visits ids in ascending order; an unclaimed id becomes a leader
    and claims all of its later unclaimed neighbours (not transitive).  Each round
    decides, from the state at its start, every undecided node whose fate no
    undecided earlier node can still change: a node whose earliest leader neighbour
    comes before all of its undecided earlier neighbours joins that leader, and a node
    with no earlier neighbour left undecided and no leader neighbour becomes a leader.
    The smallest undecided node is always decided, so the rounds end.  Returns
    (service_id, leader_id) for members and for leaders with members.
    """
    e = edges.select(F.col("service_id_a").alias("u"), F.col("service_id_b").alias("v")).distinct()
    nodes = e.select(F.col("u").alias("id")).union(e.select(F.col("v").alias("id"))).distinct()
    state = nodes.withColumn("leader", F.lit(None).cast("long")).withColumn("decided", F.lit(False))
    state = checkpointed(state)
    while not state.filter(~F.col("decided")).isEmpty():
        earlier = (e.join(state.select(F.col("id").alias("u"), F.col("decided").alias("u_decided"),
                                       (F.col("leader") == F.col("id")).alias("u_leads")), "u")
                   .groupBy(F.col("v").alias("id"))
                   .agg(F.min(F.when(~F.col("u_decided"), F.col("u"))).alias("first_open"),
                        F.min(F.when(F.col("u_leads"), F.col("u"))).alias("first_leader")))
        open_first, lead_first = F.col("first_open"), F.col("first_leader")
        joins = lead_first.isNotNull() & (open_first.isNull() | (lead_first < open_first))
        leads = open_first.isNull() & lead_first.isNull()
        new_leader = (F.when(F.col("decided"), F.lit(None).cast("long"))
                      .when(joins, lead_first).when(leads, F.col("id")))
        state = (state.join(earlier, "id", "left")
                 .select("id", F.coalesce("leader", new_leader).alias("leader"),
                         (F.col("decided") | new_leader.isNotNull()).alias("decided")))
        state = checkpointed(state)
    members = state.filter(F.col("id") != F.col("leader"))
    leaders_with = members.select(F.col("leader").alias("id")).distinct().withColumn("leader", F.col("id"))
    return (members.select(F.col("id").alias("service_id"), F.col("leader").alias("leader_id"))
            .unionByName(leaders_with.select(F.col("id").alias("service_id"), F.col("leader").alias("leader_id"))))


def master_plan(groups: DataFrame, services: DataFrame) -> DataFrame:
    """Master name per group: words shared in order by the leader and its first match."""
    svc = services.select("service_id", "item_name", "is_addon")
    first = (groups.filter(F.col("service_id") != F.col("leader_id"))
             .groupBy("leader_id").agg(F.min("service_id").alias("first_id")))
    named = (first.join(svc.select(F.col("service_id").alias("leader_id"), F.col("item_name").alias("lname"),
                                   "is_addon"), "leader_id")
             .join(svc.select(F.col("service_id").alias("first_id"), F.col("item_name").alias("fname")), "first_id"))
    shared = shared_words(F.col("lname"), F.col("fname"))
    return named.select("leader_id", F.when(shared == "", F.col("lname")).otherwise(shared).alias("master_name"),
                        "is_addon")


def link_masters(groups: DataFrame, services: DataFrame, as_of: Column) -> DataFrame:
    """Find or create a zero-price root master per (name, add-on flag) and link every member.

    New master ids continue after the largest id in a stable order of (name, flag), so a
    rerun on the same input creates the same rows.
    """
    plan = master_plan(groups, services)
    roots = (live(services).filter((F.col("retail_price") == 0) & F.col("master_service_id").isNull())
             .groupBy(F.col("item_name").alias("master_name"), "is_addon")
             .agg(F.min("service_id").alias("existing_id")))
    wanted = plan.select("master_name", "is_addon").distinct().join(roots, ["master_name", "is_addon"], "left")
    top = scalar_fields(services.agg(F.max("service_id").alias("_top")))["_top"]
    new = numbered(wanted.filter(F.col("existing_id").isNull()), ["master_name", "is_addon"], "new_id", top)
    masters = (wanted.join(new.select("master_name", "is_addon", "new_id"), ["master_name", "is_addon"], "left")
               .select("master_name", "is_addon", F.coalesce("existing_id", "new_id").alias("master_id"),
                       F.col("existing_id").isNull().alias("created")))
    links = (groups.join(plan.select("leader_id", "master_name", "is_addon"), "leader_id")
             .join(masters, ["master_name", "is_addon"])
             .select("service_id", "master_id"))
    created_rows = masters.filter("created").select(
        F.col("master_id").alias("service_id"), F.lit(None).cast("bigint").alias("erp_item_id"),
        F.col("master_name").alias("item_name"), F.lit(0.0).alias("retail_price"), "is_addon",
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("int").alias("duration"),
        F.lit(None).cast("string").alias("category_name"), F.lit(None).cast("bigint").alias("master_service_id"),
        as_of.alias("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    updated = (services.join(links, "service_id", "left")
               .withColumn("master_service_id", F.coalesce("master_id", "master_service_id")).drop("master_id"))
    return updated.unionByName(created_rows.select(*services.columns))


def undo_masters(services: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Tombstone zero-price root services that have live variants and unlink those variants.

    Returns (actions, updated services); running it again finds nothing more to do.
    """
    alive = live(services)
    roots = alive.filter((F.col("retail_price") == 0) & F.col("master_service_id").isNull()).select("service_id")
    children = alive.filter(F.col("master_service_id").isNotNull()).select("service_id", "master_service_id")
    used = children.join(roots.withColumnRenamed("service_id", "master_service_id"), "master_service_id")
    root_ids = used.select(F.col("master_service_id").alias("service_id")).distinct()
    child_ids = used.select("service_id").distinct()
    actions = (root_ids.withColumn("action", F.lit("tombstone"))
               .unionByName(child_ids.withColumn("action", F.lit("unlink"))))
    flags = actions.groupBy("service_id").agg(F.max(F.col("action") == "tombstone").alias("_t"),
                                              F.max(F.col("action") == "unlink").alias("_u"))
    updated = (services.join(flags, "service_id", "left")
               .withColumn("deleted_at", F.when(F.col("_t") & F.col("deleted_at").isNull(), as_of)
                           .otherwise(F.col("deleted_at")))
               .withColumn("master_service_id", F.when(F.col("_u"), F.lit(None).cast("bigint"))
                           .otherwise(F.col("master_service_id")))
               .drop("_t", "_u"))
    return actions, updated


def service_branch_links(services: DataFrame, visits: DataFrame, lines: DataFrame,
                         branches: DataFrame) -> DataFrame:
    """Branches of each live service from a place word in its name, else from its sales.

    Aliases are tried in ascending rank; the first rank with a contained alias decides
    and gives every branch of that rank with a matching alias.  The alias table is a
    small fixed lookup, so it is broadcast.
    """
    svc = live(services).select("service_id", F.lower(F.col("item_name")).alias("lname"))
    aliases = branches.select("location_id", "alias_rank", F.explode("aliases").alias("alias"))
    hits = svc.join(F.broadcast(aliases), F.col("lname").contains(F.col("alias")))
    best = hits.groupBy("service_id").agg(F.min("alias_rank").alias("_rank"))
    by_name = (hits.join(best, "service_id").filter(F.col("alias_rank") == F.col("_rank"))
               .select("service_id", "location_id").distinct().withColumn("source", F.lit("name")))
    sold = (live(lines).select("visit_id", "service_id")
            .join(live(visits).select("visit_id", F.col("branch_id").alias("location_id")), "visit_id")
            .select("service_id", "location_id").distinct())
    by_history = (sold.join(svc.select("service_id"), "service_id", "left_semi")
                  .join(best.select("service_id"), "service_id", "left_anti")
                  .withColumn("source", F.lit("history")))
    return by_name.unionByName(by_history)


def rollup_to_master(lines: DataFrame, services: DataFrame) -> DataFrame:
    """Each live line's service replaced by its master (one hop), with the hop depth."""
    mm = master_map(services)
    return (live(lines).select("line_id", "service_id").join(mm, "service_id", "left")
            .select("line_id", F.coalesce("rollup_id", "service_id").alias("service_id"),
                    F.col("rollup_name").alias("item_name"), F.coalesce("depth", F.lit(0)).cast("int").alias("depth")))


def _catalog_rows(catalog: DataFrame) -> DataFrame:
    name = utrim(F.col("item_name"))
    variant = utrim(F.col("variant_name"))
    minutes = F.coalesce(F.col("duration_minutes").try_cast("double").cast("int"),
                         F.when(~F.col("duration").isNull(), C.clean_duration(F.col("duration"))))
    return catalog.filter(name.isNotNull() & (name != "")).select(
        "row_seq", name.alias("name"), F.when(variant == "", None).otherwise(variant).alias("variant"),
        C.clean_price(F.col("retail_price")).alias("price"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"), minutes.alias("minutes"))


def _upsert_named(alive_roots: DataFrame, wanted: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Match wanted rows to live services by ``key``; the lowest id keeps, others are duplicates."""
    keepers = alive_roots.groupBy(*key).agg(F.min("service_id").alias("keep_id"))
    dups = (alive_roots.join(wanted.select(*key), list(key), "left_semi").join(keepers, list(key))
            .filter(F.col("service_id") != F.col("keep_id")).select("service_id"))
    return wanted.join(keepers, list(key), "left"), dups


def sync_catalog(services: DataFrame, catalog: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Upsert masters (rows without a variant) and variants (name + variant under their master).

    The first catalogue row per master name and per (name, variant) applies; duplicates
    among live services are tombstoned; missing parents and children are created with
    ids after the current largest id.  A created parent that the catalogue lists only by its
    variants takes the values of the first of them.  Returns (actions, updated services).
    """
    rows = _catalog_rows(catalog)
    masters = (rows.filter(F.col("variant").isNull()).groupBy("name")
               .agg(F.min_by(F.struct("price", "description", "minutes"), "row_seq").alias("m")))
    variants = (rows.filter(F.col("variant").isNotNull()).groupBy("name", "variant")
                .agg(F.min_by(F.struct("price", "description", "minutes"), "row_seq").alias("m")))
    alive = live(services)
    roots = alive.filter(F.col("master_service_id").isNull()).select("service_id", F.col("item_name").alias("name"))
    parent_names = masters.select("name").unionByName(variants.select("name")).distinct()
    parents, parent_dups = _upsert_named(roots, parent_names, ["name"])
    top = scalar_fields(services.agg(F.max("service_id").alias("_top")))["_top"]
    new_parents = numbered(parents.filter(F.col("keep_id").isNull()).drop("keep_id"), ["name"], "keep_id", top)
    parent_ids = parents.filter(F.col("keep_id").isNotNull()).unionByName(new_parents)
    top2 = F.greatest(scalar_fields(parent_ids.agg(F.max("keep_id").alias("_t2")))["_t2"], top)
    kids = (variants.join(parent_ids.withColumnRenamed("keep_id", "parent_id"), "name")
            .withColumn("child", F.concat_ws(" ", "name", "variant")))
    children = alive.filter(F.col("master_service_id").isNotNull()).select(
        "service_id", F.col("item_name").alias("child"), F.col("master_service_id").alias("parent_id"))
    kid_rows, kid_dups = _upsert_named(children, kids, ["child", "parent_id"])
    new_kids = numbered(kid_rows.filter(F.col("keep_id").isNull()).drop("keep_id"), ["child", "parent_id"], "keep_id", top2)
    kid_ids = kid_rows.filter(F.col("keep_id").isNotNull()).unionByName(new_kids)

    listed = rows.groupBy("name").agg(F.min_by(F.struct("price", "description", "minutes"), "row_seq").alias("v"))
    values = F.coalesce("m", "v")
    master_vals = parent_ids.join(masters, "name", "left").join(listed, "name").select(
        F.col("keep_id").alias("service_id"), F.col("name").alias("item_name"),
        F.coalesce(values["price"], F.lit(0.0)).alias("_price"), values["description"].alias("_desc"),
        values["minutes"].alias("_min"), F.lit(None).cast("bigint").alias("_parent"),
        F.col("m").isNotNull().alias("_has"))
    kid_vals = kid_ids.select(F.col("keep_id").alias("service_id"), F.col("child").alias("item_name"),
                              F.col("m.price").alias("_price"), F.col("m.description").alias("_desc"),
                              F.col("m.minutes").alias("_min"), F.col("parent_id").alias("_parent"),
                              F.lit(True).alias("_has"))
    vals = master_vals.unionByName(kid_vals)
    dup_ids = parent_dups.unionByName(kid_dups).distinct().withColumn("_dup", F.lit(True))
    existing_ids = services.select("service_id")
    updated = (services.join(vals.drop("item_name"), "service_id", "left").join(dup_ids, "service_id", "left")
               .withColumn("retail_price", F.when(F.col("_has"), F.col("_price")).otherwise(F.col("retail_price")))
               .withColumn("description", F.when(F.col("_has"), F.col("_desc")).otherwise(F.col("description")))
               .withColumn("duration", F.when(F.col("_has"), F.col("_min")).otherwise(F.col("duration")))
               .withColumn("deleted_at", F.when(F.col("_dup") & F.col("deleted_at").isNull(), as_of)
                           .otherwise(F.col("deleted_at")))
               .select(*services.columns))
    created = vals.join(existing_ids, "service_id", "left_anti").select(
        "service_id", F.lit(None).cast("bigint").alias("erp_item_id"), "item_name",
        F.coalesce("_price", F.lit(0.0)).alias("retail_price"), F.lit(False).alias("is_addon"),
        F.col("_desc").alias("description"), F.col("_min").alias("duration"),
        F.lit(None).cast("string").alias("category_name"), F.col("_parent").alias("master_service_id"),
        as_of.alias("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    result = updated.unionByName(created.select(*services.columns))
    actions = (vals.join(existing_ids.withColumn("_e", F.lit(True)), "service_id", "left")
               .select("service_id", "item_name",
                       F.when(F.col("_e").isNull(), F.lit("created")).otherwise(F.lit("updated")).alias("action"))
               .unionByName(dup_ids.join(services.select("service_id", "item_name"), "service_id")
                            .select("service_id", "item_name", F.lit("tombstoned").alias("action"))))
    return actions, result
