"""Warehouse jobs: load the pending exports, refresh stored tables, and keep them tidy.

Every job reads the input folder and writes the next snapshot of the tables it
changes to the shared store; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions import cleanse as C
from segmentkit.operators import catalog as K
from segmentkit.operators import warehouse as W
from segmentkit.sources.store import SnapshotStore, restore, tombstone, upsert
from segmentkit.sources.tables import Tables, UpdatedTables, live


def _exports(t: Tables) -> dict[str, DataFrame]:
    return {
        "member_export": W.require_columns(t.member_export, W.MEMBER_EXPORT_COLUMNS, "member_export"),
        "catalog_export": W.require_columns(t.catalog_export, W.CATALOG_EXPORT_COLUMNS, "catalog_export"),
        "invoice_export": W.require_columns(t.invoice_export, W.INVOICE_EXPORT_COLUMNS, "invoice_export"),
        "line_export": W.require_columns(t.line_export, W.LINE_EXPORT_COLUMNS, "line_export"),
    }


def run_union_paged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per customer id across the paged customer export."""
    return W.union_paged_exports(Tables(spark, data_dir).member_export)


def run_header_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice header status and time lookups."""
    return W.header_lookup(Tables(spark, data_dir).invoice_export)


def run_build_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-day visits folded from the line export."""
    return W.build_visits(Tables(spark, data_dir).line_export)


def run_inferred_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services sold but missing from the catalogue export."""
    t = Tables(spark, data_dir)
    return W.inferred_services(t.line_export, t.catalog_export)


def run_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into branch, category, product, customer, visit and line snapshots.

    The same exports always give the same snapshot: every value derives from the
    exports by explicit row-order rules, and keys are natural (ids, names, refs).
    """
    t = Tables(spark, data_dir)
    ex = _exports(t)
    store = SnapshotStore.of(spark, data_dir)
    branches = t.branch_site.select("location_id", "branch_name", "city")
    customers = W.export_customers(ex["member_export"])
    products = W.product_dim(ex["catalog_export"])
    inferred = W.inferred_services(ex["line_export"], ex["catalog_export"]).select(
        F.lit(None).cast("string").alias("erp_item_id"), "item_name", "retail_price", "is_addon",
        F.lit("").alias("description"), "duration", F.lit(None).cast("string").alias("category_name"))
    lines = W.counted_lines(ex["line_export"], customers, t.branch_site)
    visits = W.load_visits(lines, ex["invoice_export"])
    store.write("load_branch", branches)
    store.write("load_category", W.category_dim(ex["catalog_export"]))
    store.write("load_product", products.unionByName(inferred))
    store.write("load_customer", customers.drop("row_seq"))
    store.write("load_visit_line", W.load_lines(lines))
    return store.write("load_visit", visits)


def run_refresh_gender(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Members whose gender changes; writes the member table with updated_at bumped."""
    t = t or Tables(spark, data_dir)
    changes = SnapshotStore.of(spark, data_dir).write("gender_changes", W.refresh_gender(t.member, t.member_export))
    changed = changes.select("member_id").withColumn("_c", F.lit(True))
    members = (t.member.join(changes.select("member_id", "new_gender"), "member_id", "left")
               .join(changed, "member_id", "left")
               .withColumn("gender", F.when(F.col("_c"), F.col("new_gender")).otherwise(F.col("gender")))
               .withColumn("updated_at", F.when(F.col("_c"), F.current_timestamp()).otherwise(F.col("updated_at")))
               .select(*t.member.columns))
    SnapshotStore.of(spark, data_dir).write("member", members)
    return changes


def run_refresh_category(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Category per catalogued service; writes the service table and new categories."""
    t = t or Tables(spark, data_dir)
    store = SnapshotStore.of(spark, data_dir)
    result = store.write("category_assignments", W.refresh_category(t.service, t.catalog_export))
    # new spellings that differ only in case are one category
    new_cats = result.filter("created").groupBy(F.lower("category_name").alias("_key")).agg(
        F.min("category_name").alias("name"))
    store.write("new_categories", new_cats.select("name", C.slug(F.col("name")).alias("slug")))
    assigned = result.join(new_cats, F.col("created") & (F.lower("category_name") == F.col("_key")), "left").select(
        "service_id", F.coalesce("name", "category_name").alias("_c"))
    services = (t.service.join(assigned, "service_id", "left")
                .withColumn("category_name", F.coalesce("_c", "category_name")).select(*t.service.columns))
    store.write("service", services)
    return result


def run_refresh_description(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Descriptions overwritten from the catalogue; writes the service table."""
    t = t or Tables(spark, data_dir)
    store = SnapshotStore.of(spark, data_dir)
    result = store.write("description_updates", W.refresh_description(t.service, t.catalog_export))
    services = (t.service.join(result.select("service_id", F.col("description").alias("_d"),
                                             F.lit(True).alias("_m")), "service_id", "left")
                .withColumn("description", F.when(F.col("_m"), F.col("_d")).otherwise(F.col("description")))
                .select(*t.service.columns))
    store.write("service", services)
    return result


def run_refresh_line_items(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Corrected price, duration and time of loaded lines; writes the line table."""
    t = t or Tables(spark, data_dir)
    store = SnapshotStore.of(spark, data_dir)
    result = store.write("line_updates", W.refresh_line_items(t.visit_line, t.line_export))
    upd = result.select("line_id", F.col("sale_price").alias("_p"), F.col("duration").alias("_d"),
                        F.col("scheduled_date").alias("_t"), F.lit(True).alias("_m"))
    lines = (t.visit_line.join(upd, "line_id", "left")
             .withColumn("sale_price", F.when(F.col("_m"), F.col("_p")).otherwise(F.col("sale_price")))
             .withColumn("duration", F.when(F.col("_m"), F.col("_d")).otherwise(F.col("duration")))
             .withColumn("scheduled_date", F.when(F.col("_m"), F.col("_t")).otherwise(F.col("scheduled_date")))
             .select(*t.visit_line.columns))
    store.write("visit_line", lines)
    return result


def run_refresh_schedule(spark: SparkSession, data_dir: str, t: Tables | None = None, export_key: str = "invoice_no",
                         visit_key: str = "ref_number") -> DataFrame:
    """Visit times from header times by a chosen key; reports matched and updated visits."""
    t = t or Tables(spark, data_dir)
    summary, updated = W.refresh_schedule(t.visit, t.invoice_export, export_key, visit_key)
    store = SnapshotStore.of(spark, data_dir)
    summary = store.write("schedule_refresh", summary)
    if summary.first()["updated"] > 0:
        store.write("visit", updated)
    return summary


def run_upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members upserted from the customer export by ERP id."""
    t = Tables(spark, data_dir)
    updates = W.member_upserts(t.member, t.member_export)
    alive = live(t.member)
    stamp = F.current_timestamp()
    merged = upsert(alive.select("erp_id", "name", "date_of_birth", "gender", "updated_at"), updates,
                    ["erp_id"], ["name", "date_of_birth", "gender"], stamp)
    before = alive.select("erp_id", F.struct("name", "date_of_birth", "gender").alias("_old"))
    after = merged.join(before, "erp_id", "left").join(updates.select("erp_id", F.lit(True).alias("_hit")),
                                                       "erp_id", "left")
    same = (F.col("_old.name").eqNullSafe(F.col("name")) & F.col("_old.date_of_birth").eqNullSafe(F.col("date_of_birth"))
            & F.col("_old.gender").eqNullSafe(F.col("gender")))
    action = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(F.col("_hit").isNull() | same, F.lit("unchanged")).otherwise(F.lit("updated")))
    result = after.select("erp_id", "name", "date_of_birth", "gender", action.alias("action"))
    store = SnapshotStore.of(spark, data_dir)
    store.write("member", W.apply_member_upserts(t.member, result, stamp))
    return store.write("member_upsert", result)


def run_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending lines that the load leaves out, with every reason; the whole lines go to a quarantine table."""
    t = Tables(spark, data_dir)
    rejected = W.rejected_lines(t.line_export, t.member_export, t.branch_site)
    return SnapshotStore.of(spark, data_dir).write("rejected_lines", rejected).select("row_seq", "ref_no", "reasons")


def run_retire_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services tombstoned or restored by the catalogue export; writes the service table."""
    t = Tables(spark, data_dir)
    store = SnapshotStore.of(spark, data_dir)
    judged = store.write("service_retirement", W.retire_services(t.service, t.catalog_export))
    kept = restore(tombstone(judged, F.col("action") == "tombstone", F.current_timestamp()), F.col("action") == "restore")
    store.write("service", kept.drop("action"))
    return judged.filter("action IS NOT NULL").select("service_id", "action")


def run_purge_deleted_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge tombstoned visits with their lines; writes new visit and line snapshots."""
    t = Tables(spark, data_dir)
    store = SnapshotStore.of(spark, data_dir)
    visits, lines = W.purge_deleted(t.visit, t.visit_line)
    store.write("visit", visits)
    return store.write("visit_line", lines).select("line_id", "visit_id")


def run_sync_catalog_masters(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Upsert masters and variants from the catalogue; returns the action per service."""
    t = t or Tables(spark, data_dir)
    actions, services = K.sync_catalog(t.service, t.catalog_export, F.current_timestamp())
    store = SnapshotStore.of(spark, data_dir)
    store.write("service", services)
    return store.write("catalog_sync_actions", actions)


def run_refresh_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh commands in order, stopping at the first failure; one row per step.

    Each step reads the tables as the steps before it left them.
    """
    from segmentkit.plans import catalog as catalog_plans
    steps = [
        ("gender", run_refresh_gender),
        ("category", run_refresh_category),
        ("description", run_refresh_description),
        ("masters", run_sync_catalog_masters),
        ("variants", catalog_plans.run_normalize_variants),
        ("branches", catalog_plans.run_service_branch_links),
        ("items", run_refresh_line_items),
        ("schedule", run_refresh_schedule),
    ]
    tables = UpdatedTables(spark, data_dir, SnapshotStore.of(spark, data_dir))
    rows = []
    failed = False
    for order, (name, step) in enumerate(steps, start=1):
        if failed:
            rows.append((order, name, "skipped", None, None))
            continue
        try:
            count = step(spark, data_dir, tables).count()
            rows.append((order, name, "ok", count, None))
        except Exception as exc:  # a failed step stops the chain and is reported
            failed = True
            rows.append((order, name, "failed", None, str(exc).splitlines()[0][:500]))
    return spark.createDataFrame(rows, "step int, name string, status string, rows bigint, error string")


# Reference SQL (DuckDB dialect) over the input tables registered as views.
_TRIM = "regexp_replace({0}, '^[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{3000}}]+|[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{3000}}]+$', '', 'g')"
_PRICE = ("CASE WHEN regexp_full_match({0}, '[0-9]+(\\.[0-9]{{3}})*(,[0-9]+)?') "
          "THEN CAST(replace(replace({0}, '.', ''), ',', '.') AS DOUBLE) "
          "WHEN regexp_full_match({0}, '[0-9]*\\.[0-9]+') THEN CAST({0} AS DOUBLE) ELSE 0.0 END")
_MINUTES = ("CAST(60 * coalesce(TRY_CAST(nullif(regexp_extract(lower({0}), '([0-9]+)\\s*h', 1), '') AS INTEGER), 0) "
            "+ coalesce(TRY_CAST(nullif(regexp_extract(lower({0}), '([0-9]+)\\s*m', 1), '') AS INTEGER), 0) AS INTEGER)")

UNION_PAGED_EXPORTS_SQL = """
SELECT id, row_seq, page, name, date_of_birth, gender
FROM (SELECT *, row_number() OVER (PARTITION BY """ + _TRIM.format("id") + """ ORDER BY page, row_seq) AS rn
      FROM member_export)
WHERE rn = 1
"""

HEADER_LOOKUP_SQL = """
WITH h AS (
    SELECT customer, invoice_date, row_seq,
           CASE WHEN """ + _TRIM.format("status") + """ = '' THEN 'NAN' ELSE upper(""" + _TRIM.format("status") + """) END
               AS st,
           CAST(coalesce(try_strptime(invoice_time, '%d %b %Y %H:%M'),
                         try_strptime(invoice_time, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) AS ts
    FROM invoice_export
),
last_status AS (
    SELECT customer, invoice_date, arg_max(st, row_seq) AS status FROM h GROUP BY customer, invoice_date
),
last_time AS (
    SELECT lower(customer) AS lc, invoice_date, arg_max(ts, row_seq) AS header_time
    FROM h WHERE ts IS NOT NULL GROUP BY lower(customer), invoice_date
)
SELECT s.customer, s.invoice_date, s.status, t.header_time
FROM last_status s LEFT JOIN last_time t ON t.lc = lower(s.customer) AND t.invoice_date = s.invoice_date
"""

INFERRED_SERVICES_SQL = """
WITH lines AS (
    SELECT """ + _TRIM.format("service") + """ AS item_name, row_seq,
           """ + _PRICE.format(_TRIM.format("price")) + """ AS retail_price,
           """ + _MINUTES.format("duration") + """ AS duration
    FROM line_export
),
catalogued AS (SELECT DISTINCT """ + _TRIM.format("item_name") + """ AS item_name FROM catalog_export)
SELECT item_name, arg_min(retail_price, row_seq) AS retail_price, arg_min(duration, row_seq) AS duration,
       FALSE AS is_addon
FROM lines
WHERE item_name IS NOT NULL AND item_name <> '' AND item_name NOT IN (SELECT item_name FROM catalogued WHERE item_name IS NOT NULL)
GROUP BY item_name
"""

BUILD_VISITS_SQL = """
WITH l AS (
    SELECT """ + _TRIM.format("client") + """ AS client, row_seq, branch_id,
           CAST(try_strptime(""" + _TRIM.format("scheduled_date") + """, '%Y-%m-%d') AS DATE) AS visit_date,
           """ + _PRICE.format(_TRIM.format("price")) + """ AS price,
           CASE WHEN regexp_full_match(""" + _TRIM.format("time") + """, '[0-9]{1,2}:[0-9]{2}')
                THEN """ + _TRIM.format("time") + """ END AS clock,
           upper(""" + _TRIM.format("status") + """) AS st
    FROM line_export
    WHERE """ + _TRIM.format("client") + """ <> ''
      AND regexp_full_match(""" + _TRIM.format("scheduled_date") + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT client, visit_date,
       CAST(visit_date AS TIMESTAMP) + coalesce(CAST(arg_min_null(clock, row_seq) || ':00' AS INTERVAL), INTERVAL 0 MINUTE)
           AS scheduled_date,
       arg_min(branch_id, row_seq) AS branch_id, sum(price) AS total_price, count(*) AS lines,
       coalesce(arg_min(st, row_seq) FILTER (WHERE st <> '' AND st <> 'UNKNOWN'), 'UNKNOWN') AS status
FROM l WHERE visit_date IS NOT NULL
GROUP BY client, visit_date
"""

PURGE_DELETED_VISITS_SQL = """
SELECT l.line_id, l.visit_id
FROM visit_line l JOIN visit v ON v.visit_id = l.visit_id
WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL
"""

WAREHOUSE_LOAD_SQL = """
WITH customers AS (
    SELECT """ + _TRIM.format("id") + """ AS erp_id, arg_min(""" + _TRIM.format("name") + """, row_seq) AS name,
           min(row_seq) AS row_seq
    FROM member_export
    WHERE """ + _TRIM.format("name") + """ <> '' AND """ + _TRIM.format("name") + """ <> 'nan'
    GROUP BY 1
),
by_name AS (SELECT name, arg_max(erp_id, row_seq) AS erp_id FROM customers GROUP BY name),
headers AS (
    SELECT """ + _TRIM.format("customer") + """ AS name, """ + _TRIM.format("invoice_date") + """ AS date_text,
           arg_max(status, row_seq) AS status
    FROM invoice_export GROUP BY 1, 2
),
lines AS (
    SELECT b.erp_id, l.row_seq, l.branch_id, """ + _TRIM.format("l.scheduled_date") + """ AS date_text,
           CAST(strptime(""" + _TRIM.format("l.scheduled_date") + """, '%Y-%m-%d') AS DATE) AS visit_date,
           """ + _PRICE.format(_TRIM.format("l.price")) + """ AS price,
           CASE WHEN regexp_full_match(""" + _TRIM.format("l.time") + """, '[0-9]{1,2}:[0-9]{2}')
                THEN """ + _TRIM.format("l.time") + """ END AS clock,
           """ + _TRIM.format("l.client") + """ AS name
    FROM line_export l
    JOIN by_name b ON b.name = """ + _TRIM.format("l.client") + """
    WHERE l.branch_id IN (SELECT location_id FROM branch_site)
      AND """ + _TRIM.format("l.service") + """ <> ''
      AND regexp_full_match(""" + _TRIM.format("l.scheduled_date") + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(""" + _TRIM.format("l.scheduled_date") + """, '%Y-%m-%d') IS NOT NULL
),
visits AS (
    SELECT erp_id, visit_date, arg_min(name, row_seq) AS name, arg_min(date_text, row_seq) AS date_text,
           arg_min(branch_id, row_seq) AS branch_id, arg_min_null(clock, row_seq) AS clock,
           sum(price) AS total_price
    FROM lines GROUP BY erp_id, visit_date
)
SELECT 'BSK-' || v.erp_id || '-' || strftime(v.visit_date, '%Y%m%d') AS ref_number,
       v.erp_id AS customer_erp_id, v.branch_id,
       CAST(v.visit_date AS TIMESTAMP) + coalesce(CAST(v.clock || ':00' AS INTERVAL), INTERVAL 0 MINUTE) AS scheduled_date,
       v.total_price,
       CASE WHEN h.status IS NULL THEN 'UNKNOWN'
            WHEN """ + _TRIM.format("h.status") + """ = '' THEN 'NAN'
            ELSE upper(""" + _TRIM.format("h.status") + """) END AS status
FROM visits v LEFT JOIN headers h ON h.name = v.name AND h.date_text = v.date_text
"""

_GENDER = ("CASE WHEN lower({0}) IN ('male', 'm', 'laki-laki', 'l', 'pria') THEN TRUE "
           "WHEN lower({0}) IN ('female', 'f', 'perempuan', 'p', 'wanita') THEN FALSE END")

REFRESH_GENDER_SQL = """
WITH latest AS (
    SELECT """ + _TRIM.format("id") + """ AS id, arg_max_null(gender, row_seq) AS g FROM member_export GROUP BY 1
),
parsed AS (SELECT id, """ + _GENDER.format(_TRIM.format("g")) + """ AS new_gender FROM latest)
SELECT m.member_id, m.gender AS old_gender, p.new_gender
FROM member m JOIN parsed p ON CAST(m.erp_id AS VARCHAR) = p.id
WHERE m.deleted_at IS NULL AND m.gender IS DISTINCT FROM p.new_gender
"""

REFRESH_DESCRIPTION_SQL = """
WITH latest AS (
    SELECT lower(""" + _TRIM.format("item_name") + """) AS k, arg_max_null(description, row_seq) AS d
    FROM catalog_export GROUP BY 1
),
new AS (SELECT k, nullif(""" + _TRIM.format("d") + """, '') AS description FROM latest)
SELECT s.service_id, n.description, s.description IS DISTINCT FROM n.description AS changed
FROM service s JOIN new n ON lower(""" + _TRIM.format("s.item_name") + """) = n.k
WHERE s.deleted_at IS NULL
"""

REFRESH_LINE_ITEMS_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_no ORDER BY row_seq DESC) AS rn FROM line_export)
    WHERE rn = 1
),
target AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_number ORDER BY line_id DESC) AS rn
                   FROM visit_line WHERE deleted_at IS NULL AND ref_number IS NOT NULL)
    WHERE rn = 1
),
new AS (
    SELECT t.line_id, t.sale_price AS old_price, t.duration AS old_duration, t.scheduled_date AS old_time,
           """ + _PRICE.format(_TRIM.format("e.price")) + """ AS sale_price,
           CAST(""" + _MINUTES.format("e.duration") + """ AS DOUBLE) AS duration,
           CASE WHEN regexp_full_match(""" + _TRIM.format("e.scheduled_date") + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(""" + _TRIM.format("e.scheduled_date") + """, '%Y-%m-%d') IS NOT NULL
                 AND regexp_full_match(""" + _TRIM.format("e.time") + """, '[0-9]{1,2}:[0-9]{2}')
                THEN CAST(strptime(""" + _TRIM.format("e.scheduled_date") + """, '%Y-%m-%d') AS TIMESTAMP)
                     + CAST(""" + _TRIM.format("e.time") + """ || ':00' AS INTERVAL)
           END AS parsed_time
    FROM target t JOIN latest e ON e.ref_no = t.ref_number
)
SELECT line_id, sale_price, duration, coalesce(parsed_time, old_time) AS scheduled_date,
       (old_price IS DISTINCT FROM sale_price) OR (old_duration IS DISTINCT FROM duration)
           OR (old_time IS DISTINCT FROM coalesce(parsed_time, old_time)) AS changed
FROM new
"""

REFRESH_SCHEDULE_SQL = """
WITH parsed AS (
    SELECT invoice_no AS k, row_seq,
           CAST(coalesce(try_strptime(invoice_time, '%d %b %Y %H:%M'),
                         try_strptime(invoice_time, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) AS ts
    FROM invoice_export
),
latest AS (SELECT k, arg_max(ts, row_seq) AS ts FROM parsed WHERE ts IS NOT NULL GROUP BY k)
SELECT count(*) AS matched, count(*) FILTER (WHERE v.scheduled_date IS DISTINCT FROM l.ts) AS updated
FROM visit v JOIN latest l ON v.ref_number = l.k
WHERE v.deleted_at IS NULL
"""

REFRESH_CATEGORY_SQL = """
WITH ok AS (
    SELECT lower(""" + _TRIM.format("item_name") + """) AS k, row_seq, """ + _TRIM.format("treatment_name") + """ AS cat
    FROM catalog_export
    WHERE """ + _TRIM.format("item_name") + """ <> '' AND """ + _TRIM.format("treatment_name") + """ <> ''
),
latest AS (SELECT k, arg_max(cat, row_seq) AS cat FROM ok GROUP BY k),
spelling AS (
    SELECT lower(category_name) AS lc, min(category_name) AS existing
    FROM service WHERE deleted_at IS NULL AND category_name IS NOT NULL GROUP BY 1
)
SELECT s.service_id, coalesce(sp.existing, l.cat) AS category_name, sp.existing IS NULL AS created
FROM service s
JOIN latest l ON lower(""" + _TRIM.format("s.item_name") + """) = l.k
LEFT JOIN spelling sp ON sp.lc = lower(l.cat)
WHERE s.deleted_at IS NULL
"""

RETIRE_SERVICES_SQL = """
SELECT service_id, CASE WHEN deleted_at IS NULL THEN 'tombstone' ELSE 'restore' END AS action
FROM service
WHERE erp_item_id IS NOT NULL
  AND (deleted_at IS NULL) != (CAST(erp_item_id AS VARCHAR) IN (SELECT trim(item_id) FROM catalog_export WHERE item_id IS NOT NULL))
"""
