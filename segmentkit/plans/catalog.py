"""Catalogue jobs: variant detection and grouping, masters, branch links and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import catalog as K
from segmentkit.sources.store import SnapshotStore
from segmentkit.sources.tables import Tables


def run_similar_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of unlinked services similar enough to be variants of one product."""
    t = Tables(spark, data_dir)
    return K.similar_services(t.service, t.branch_site)


def _groups(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    t = t or Tables(spark, data_dir)
    edges = SnapshotStore.of(spark, data_dir).write("similar_pairs", K.similar_services(t.service, t.branch_site))
    return K.greedy_groups(edges)


def run_group_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy variant groups: (service_id, leader_id)."""
    return _groups(spark, data_dir)


def run_link_masters(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Master per variant group, found or created, and the link of every member."""
    t = t or Tables(spark, data_dir)
    groups = SnapshotStore.of(spark, data_dir).write("variant_groups", _groups(spark, data_dir, t))
    plan = K.master_plan(groups, t.service)
    updated = K.link_masters(groups, t.service, F.current_timestamp())
    linked = SnapshotStore.of(spark, data_dir).write("service", updated)
    return (groups.join(plan, "leader_id")
            .join(linked.select("service_id", "master_service_id"), "service_id")
            .select("service_id", "leader_id", "master_name", F.col("master_service_id").alias("master_id")))


def run_normalize_variants(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Group similar unlinked services and link each group to a zero-price master."""
    return run_link_masters(spark, data_dir, t)


def run_undo_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tombstone zero-price roots with variants and unlink the variants."""
    t = Tables(spark, data_dir)
    actions, updated = K.undo_masters(t.service, F.current_timestamp())
    store = SnapshotStore.of(spark, data_dir)
    actions = store.write("undo_master_actions", actions)
    store.write("service", updated)
    return actions


def run_service_branch_links(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Branches where each service is sold; new links are added to the stored ones."""
    t = t or Tables(spark, data_dir)
    links = K.service_branch_links(t.service, t.visit, t.visit_line, t.branch_site)
    store = SnapshotStore.of(spark, data_dir)
    table = "service_branch"
    if store.exists(table):
        stored = store.read(table)
        links_all = stored.unionByName(links.join(stored.select("service_id", "location_id"),
                                                  ["service_id", "location_id"], "left_anti"))
    else:
        links_all = links
    store.write(table, links_all)
    return links


def run_rollup_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live line's service rolled up one level to its master."""
    t = Tables(spark, data_dir)
    return K.rollup_to_master(t.visit_line, t.service)


# Reference SQL (DuckDB dialect) over the input tables registered as views.
ROLLUP_TO_MASTER_SQL = """
SELECT l.line_id,
       CASE WHEN s.master_service_id IS NOT NULL THEN s.master_service_id ELSE l.service_id END AS service_id,
       CASE WHEN s.master_service_id IS NOT NULL THEN m.item_name ELSE s.item_name END AS item_name,
       CASE WHEN s.master_service_id IS NOT NULL THEN 1 ELSE 0 END AS depth
FROM visit_line l
LEFT JOIN service s ON s.service_id = l.service_id
LEFT JOIN service m ON m.service_id = s.master_service_id
WHERE l.deleted_at IS NULL
"""

UNDO_MASTERS_SQL = """
WITH roots AS (
    SELECT r.service_id FROM service r
    WHERE r.deleted_at IS NULL AND r.retail_price = 0 AND r.master_service_id IS NULL
      AND EXISTS (SELECT 1 FROM service c WHERE c.deleted_at IS NULL AND c.master_service_id = r.service_id)
)
SELECT service_id, 'tombstone' AS action FROM roots
UNION ALL
SELECT c.service_id, 'unlink' AS action
FROM service c JOIN roots r ON c.master_service_id = r.service_id
WHERE c.deleted_at IS NULL
"""

SERVICE_BRANCH_LINKS_SQL = """
WITH svc AS (SELECT service_id, lower(item_name) AS lname FROM service WHERE deleted_at IS NULL),
aliases AS (SELECT location_id, alias_rank, unnest(aliases) AS alias FROM branch_site),
hits AS (
    SELECT s.service_id, a.location_id, a.alias_rank
    FROM svc s JOIN aliases a ON contains(s.lname, a.alias)
),
first_rank AS (SELECT service_id, min(alias_rank) AS r FROM hits GROUP BY service_id),
by_name AS (
    SELECT DISTINCT h.service_id, h.location_id, 'name' AS source
    FROM hits h JOIN first_rank f ON f.service_id = h.service_id AND f.r = h.alias_rank
),
by_history AS (
    SELECT DISTINCT l.service_id, v.branch_id AS location_id, 'history' AS source
    FROM visit_line l JOIN visit v ON v.visit_id = l.visit_id
    WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL
      AND l.service_id IN (SELECT service_id FROM svc)
      AND l.service_id NOT IN (SELECT service_id FROM first_rank)
)
SELECT * FROM by_name
UNION ALL
SELECT * FROM by_history
"""
