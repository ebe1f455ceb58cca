"""Loading the raw text exports into the star schema, and refreshing it from new exports.

Row order carries meaning in the exports (first or last row wins), so every rule uses
the explicit ``row_seq`` column through ``min_by`` / ``max_by`` aggregates, never file
order.  Names are joined to their dimension rows only after each dimension has been
reduced to one row per name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions import cleanse as C
from segmentkit.operators.ordering import numbered
from segmentkit.sources.tables import live

MEMBER_EXPORT_COLUMNS = ("row_seq", "page", "id", "name", "date_of_birth", "gender")
CATALOG_EXPORT_COLUMNS = ("row_seq", "item_id", "item_name", "variant_name", "treatment_name", "retail_price",
                          "description", "duration", "duration_minutes", "group_name")
INVOICE_EXPORT_COLUMNS = ("row_seq", "invoice_no", "customer", "invoice_date", "invoice_time", "status",
                          "location", "gross_total", "branch_id", "branch_name")
LINE_EXPORT_COLUMNS = ("row_seq", "ref_no", "client", "service", "price", "duration", "status",
                       "scheduled_date", "time", "branch_id", "branch_name", "created_by")

# Birth-date layouts of the customer export, tried in this order.
BIRTH_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd MMM yyyy")
ADDON_WORDS = ("MASKER", "ADDITIONAL")


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail clearly when an export lacks a declared column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def parse_birth_date(c: Column | str) -> Column:
    """Birth date text in any known layout, else null."""
    t = C.utrim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(*[F.try_to_date(t, f) for f in BIRTH_DATE_FORMATS])


def valid_name(c: Column) -> Column:
    t = C.utrim(c)
    return t.isNotNull() & (t != "") & (t != "nan")


def union_paged_exports(export: DataFrame) -> DataFrame:
    """First row per trimmed customer id in (page, row_seq) order; columns unchanged."""
    first = (export.groupBy(C.utrim(F.col("id")).alias("_key"))
             .agg(F.min_by(F.struct(*[F.col(c) for c in MEMBER_EXPORT_COLUMNS]),
                           F.struct("page", "row_seq")).alias("r")))
    return first.select("r.id", "r.row_seq", "r.page", "r.name", "r.date_of_birth", "r.gender")


def export_customers(export: DataFrame) -> DataFrame:
    """Named customers of the export, first row per id: (erp_id, name, date_of_birth, gender, row_seq)."""
    named = export.filter(valid_name(F.col("name")))
    first = (named.groupBy(C.utrim(F.col("id")).alias("erp_id"))
             .agg(F.min_by(F.struct("row_seq", "name", "date_of_birth", "gender"), F.col("row_seq")).alias("r")))
    return first.select("erp_id", C.utrim(F.col("r.name")).alias("name"),
                        parse_birth_date(F.col("r.date_of_birth")).alias("date_of_birth"),
                        C.clean_gender(F.col("r.gender")).alias("gender"), F.col("r.row_seq").alias("row_seq"))


def customer_by_name(customers: DataFrame) -> DataFrame:
    """One customer per exact name: namesakes resolve to the highest ``row_seq``."""
    return (customers.groupBy("name").agg(F.max_by("erp_id", "row_seq").alias("erp_id")))


def header_lookup(invoices: DataFrame) -> DataFrame:
    """Last status per (customer, date text); last parsable time per (lower customer, date text)."""
    status = (invoices.groupBy("customer", "invoice_date")
              .agg(F.max_by("status", "row_seq").alias("_status")))
    parsed = invoices.withColumn("_ts", C.parse_invoice_time("invoice_time")).filter(F.col("_ts").isNotNull())
    times = (parsed.groupBy(F.lower("customer").alias("_lc"), "invoice_date")
             .agg(F.max_by("_ts", "row_seq").alias("header_time")))
    return (status.withColumn("_lc", F.lower("customer"))
            .join(times, ["_lc", "invoice_date"], "left")
            .select("customer", "invoice_date", C.upper_status(F.col("_status")).alias("status"), "header_time"))


def line_clock(date_col: Column, time_col: Column) -> Column:
    """A line's start: its date plus its HH:mm time, or midnight when the time is missing."""
    return F.coalesce(C.date_and_clock(date_col, time_col), F.to_timestamp(C.parse_iso_date(date_col)))


def build_visits(lines: DataFrame) -> DataFrame:
    """Fold export lines into customer-day visits (client names compared after trimming)."""
    client = C.utrim(F.col("client"))
    day = C.parse_iso_date(F.col("scheduled_date"))
    kept = lines.filter((client != "") & client.isNotNull() & day.isNotNull())
    status = C.upper_status(F.col("status"), blank_as="")
    rows = kept.select(client.alias("client"), day.alias("visit_date"), "row_seq", "branch_id",
                       C.clean_price("price").alias("_price"),
                       line_clock(F.col("scheduled_date"), F.col("time")).alias("_start"),
                       F.when((status != "") & (status != "UNKNOWN"), status).alias("_status"))
    return (rows.groupBy("client", "visit_date")
            .agg(F.min_by(F.struct("_start", "branch_id"), "row_seq").alias("_first"),
                 F.sum("_price").alias("total_price"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min(F.when(F.col("_status").isNotNull(), F.struct("row_seq", "_status")))["_status"].alias("_st"))
            .select("client", "visit_date", F.col("_first._start").alias("scheduled_date"),
                    F.col("_first.branch_id").alias("branch_id"), "total_price", "lines",
                    F.coalesce("_st", F.lit("UNKNOWN")).alias("status")))


def inferred_services(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Services sold in the line export but absent from the catalogue, priced from their first line."""
    name = C.utrim(F.col("service"))
    sold = lines.filter(name.isNotNull() & (name != "")).select(name.alias("item_name"), "row_seq", "price", "duration")
    known = catalog.select(C.utrim(F.col("item_name")).alias("item_name")).filter(F.col("item_name").isNotNull())
    missing = sold.join(known.distinct(), "item_name", "left_anti")
    first = missing.groupBy("item_name").agg(F.min_by(F.struct("price", "duration"), "row_seq").alias("r"))
    return first.select("item_name", C.clean_price(F.col("r.price")).alias("retail_price"),
                        C.clean_duration(F.col("r.duration")).alias("duration"), F.lit(False).alias("is_addon"))


def category_dim(catalog: DataFrame) -> DataFrame:
    """Distinct non-blank treatment names with a slug."""
    name = C.utrim(F.col("treatment_name"))
    return (catalog.filter(name.isNotNull() & (name != "")).select(name.alias("name")).distinct()
            .select("name", C.slug(F.col("name")).alias("slug")))


def product_dim(catalog: DataFrame) -> DataFrame:
    """One product per non-blank item id (first row wins) with cleaned price, duration and flags."""
    item_id = C.utrim(F.col("item_id"))
    rows = catalog.filter(item_id.isNotNull() & (item_id != ""))
    first = rows.groupBy(item_id.alias("erp_item_id")).agg(
        F.min_by(F.struct(*[F.col(c) for c in CATALOG_EXPORT_COLUMNS]), "row_seq").alias("r"))
    name = C.utrim(F.col("r.item_name"))
    minutes = F.coalesce(F.col("r.duration_minutes").try_cast("double").cast("int"),
                         F.when(~C.is_blank(F.col("r.duration")), C.clean_duration(F.col("r.duration"))),
                         F.lit(0))
    addon = F.lit(False)
    for w in ADDON_WORDS:
        addon = addon | F.upper(name).contains(w)
    return first.select(
        F.col("erp_item_id"), name.alias("item_name"), C.clean_price(F.col("r.retail_price")).alias("retail_price"),
        addon.alias("is_addon"), F.coalesce(F.col("r.description"), F.lit("")).alias("description"),
        minutes.alias("duration"), C.utrim(F.col("r.treatment_name")).alias("category_name"))


def counted_lines(lines: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Export lines that load: a known customer name, a known branch, a service and a valid date."""
    by_name = customer_by_name(customers)
    client = C.utrim(F.col("client"))
    service = C.utrim(F.col("service"))
    day = C.parse_iso_date(F.col("scheduled_date"))
    return (lines.select("row_seq", client.alias("name"), service.alias("service"), day.alias("visit_date"),
                         F.col("scheduled_date").alias("date_text"), "time", "branch_id", "price", "duration",
                         "status", C.utrim(F.col("ref_no")).alias("ref_number"))
            .filter(F.col("service").isNotNull() & (F.col("service") != "") & F.col("visit_date").isNotNull())
            .join(by_name, "name")
            .join(F.broadcast(branches.select(F.col("location_id").alias("branch_id"))), "branch_id", "left_semi"))


def rejected_lines(lines: DataFrame, members: DataFrame, branches: DataFrame) -> DataFrame:
    """Export lines that ``counted_lines`` leaves out, with all their columns and every reason in ``reasons``."""
    names = export_customers(members).select(F.col("name").alias("_client")).distinct()
    sites = branches.select(F.col("location_id").alias("_branch")).distinct()
    service = C.utrim(F.col("service"))
    checked = (lines.join(names, C.utrim(F.col("client")) == F.col("_client"), "left")
               .join(F.broadcast(sites), F.col("branch_id") == F.col("_branch"), "left"))
    tests = {"client": F.col("_client").isNull(), "branch": F.col("_branch").isNull(),
             "service": service.isNull() | (service == ""), "date": C.parse_iso_date(F.col("scheduled_date")).isNull()}
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in tests.items()]))
    return checked.withColumn("reasons", reasons).filter(F.size("reasons") > 0).drop("_client", "_branch")


def retire_services(services: DataFrame, catalog: DataFrame) -> DataFrame:
    """``services`` with ``action``: tombstone if live and no longer listed, restore if listed again, else null.

    Services without an ERP id are made here, not delivered, so the catalogue decides nothing about them.
    """
    listed = catalog.select(C.utrim(F.col("item_id")).alias("_item")).distinct()
    marked = services.join(listed, F.col("erp_item_id").cast("string") == F.col("_item"), "left")
    gone, alive = F.col("_item").isNull(), F.col("deleted_at").isNull()
    action = F.when(F.col("erp_item_id").isNotNull() & alive & gone, "tombstone").when(~alive & ~gone, "restore")
    return marked.withColumn("action", action).drop("_item")


def header_status(invoices: DataFrame) -> DataFrame:
    """Last header status per (trimmed customer name, trimmed date text), upper case."""
    return (invoices.groupBy(C.utrim(F.col("customer")).alias("name"), C.utrim(F.col("invoice_date")).alias("date_text"))
            .agg(C.upper_status(F.max_by("status", "row_seq")).alias("_hstatus")))


def load_visits(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One visit per (customer, day): totals, first line's branch and time, header status."""
    status = header_status(invoices)
    rows = (lines.join(status, ["name", "date_text"], "left")
            .select("erp_id", "visit_date", "row_seq", "branch_id", C.clean_price("price").alias("_price"),
                    line_clock(F.col("date_text"), F.col("time")).alias("_start"),
                    F.coalesce("_hstatus", F.lit("UNKNOWN")).alias("_status")))
    visits = (rows.groupBy("erp_id", "visit_date")
              .agg(F.min_by(F.struct("_start", "branch_id", "_status"), "row_seq").alias("_first"),
                   F.sum("_price").alias("total_price")))
    ref = F.concat(F.lit("BSK-"), F.col("erp_id"), F.lit("-"), F.date_format("visit_date", "yyyyMMdd"))
    return visits.select(ref.alias("ref_number"), F.col("erp_id").alias("customer_erp_id"),
                         F.col("_first.branch_id").cast("bigint").alias("branch_id"),
                         F.col("_first._start").alias("scheduled_date"), "total_price",
                         F.col("_first._status").alias("status"))


def load_lines(lines: DataFrame) -> DataFrame:
    """One item per counted line, keyed to its visit by (customer, day)."""
    ref = F.concat(F.lit("BSK-"), F.col("erp_id"), F.lit("-"), F.date_format("visit_date", "yyyyMMdd"))
    return lines.select(
        F.col("row_seq").alias("line_seq"), "ref_number", ref.alias("visit_ref"), F.col("service").alias("item_name"),
        F.lit(1).alias("quantity"), C.clean_price("price").alias("sale_price"),
        C.clean_duration("duration").cast("double").alias("duration"),
        C.upper_status(F.col("status")).alias("status"),
        line_clock(F.col("date_text"), F.col("time")).alias("scheduled_date"))


def refresh_gender(members: DataFrame, export: DataFrame) -> DataFrame:
    """(member_id, old_gender, new_gender) for live members whose parsed gender changes."""
    latest = (export.groupBy(C.utrim(F.col("id")).alias("_id"))
              .agg(F.max_by("gender", "row_seq").alias("_g"))
              .select("_id", C.clean_gender(F.col("_g")).alias("new_gender")))
    m = live(members).select("member_id", F.col("erp_id").cast("string").alias("_id"),
                             F.col("gender").alias("old_gender"))
    return (m.join(latest, "_id").filter(~F.col("old_gender").eqNullSafe(F.col("new_gender")))
            .select("member_id", "old_gender", "new_gender"))


def _catalog_key(c: Column) -> Column:
    return F.lower(C.utrim(c))


def refresh_category(services: DataFrame, catalog: DataFrame) -> DataFrame:
    """(service_id, category_name, created) from the last catalogue row per item name."""
    ok = catalog.filter(~C.is_blank(F.col("item_name")) & ~C.is_blank(F.col("treatment_name")))
    latest = ok.groupBy(_catalog_key(F.col("item_name")).alias("_key")).agg(
        C.utrim(F.max_by("treatment_name", "row_seq")).alias("_cat"))
    alive = live(services)
    spelling = (alive.filter(F.col("category_name").isNotNull())
                .groupBy(F.lower("category_name").alias("_lc")).agg(F.min("category_name").alias("_existing")))
    matched = (alive.select("service_id", _catalog_key(F.col("item_name")).alias("_key")).join(latest, "_key")
               .withColumn("_lc", F.lower("_cat")).join(spelling, "_lc", "left"))
    return matched.select("service_id", F.coalesce("_existing", "_cat").alias("category_name"),
                          F.col("_existing").isNull().alias("created"))


def refresh_description(services: DataFrame, catalog: DataFrame) -> DataFrame:
    """(service_id, description, changed) from the last catalogue row per item name."""
    latest = catalog.groupBy(_catalog_key(F.col("item_name")).alias("_key")).agg(
        F.max_by("description", "row_seq").alias("_d"))
    desc = C.utrim(F.col("_d"))
    new = F.when(desc.isNull() | (desc == ""), F.lit(None).cast("string")).otherwise(desc)
    matched = live(services).select("service_id", "description", _catalog_key(F.col("item_name")).alias("_key")) \
        .join(latest.filter(F.col("_key").isNotNull()), "_key")
    return matched.select("service_id", new.alias("new_description"), "description") \
        .select("service_id", F.col("new_description").alias("description"),
                (~F.col("new_description").eqNullSafe(F.col("description"))).alias("changed"))


def refresh_line_items(lines: DataFrame, export: DataFrame) -> DataFrame:
    """Updated price, duration and time of the live line with the highest id per export ref."""
    latest = export.groupBy(F.col("ref_no").alias("ref_number")).agg(
        F.max_by(F.struct("price", "duration", "scheduled_date", "time"), "row_seq").alias("r"))
    target = (live(lines).filter(F.col("ref_number").isNotNull()).groupBy("ref_number")
              .agg(F.max("line_id").alias("line_id")))
    cur = live(lines).select("line_id", F.col("sale_price").alias("_p"), F.col("duration").alias("_d"),
                             F.col("scheduled_date").alias("_t"))
    joined = target.join(latest, "ref_number").join(cur, "line_id")
    new_p = C.clean_price(F.col("r.price"))
    new_d = C.clean_duration(F.col("r.duration")).cast("double")
    new_t = F.coalesce(C.date_and_clock(F.col("r.scheduled_date"), F.col("r.time")), F.col("_t"))
    changed = ~new_p.eqNullSafe(F.col("_p")) | ~new_d.eqNullSafe(F.col("_d")) | ~new_t.eqNullSafe(F.col("_t"))
    return joined.select("line_id", new_p.alias("sale_price"), new_d.alias("duration"),
                         new_t.alias("scheduled_date"), changed.alias("changed"))


def refresh_schedule(visits: DataFrame, invoices: DataFrame, export_key: str = "invoice_no",
                     visit_key: str = "ref_number") -> tuple[DataFrame, DataFrame]:
    """New visit times from the last parsable header time per key.

    Returns (summary row with matched and updated counts, the updated visit table).
    """
    parsed = invoices.withColumn("_ts", C.parse_invoice_time("invoice_time")).filter(F.col("_ts").isNotNull())
    latest = parsed.groupBy(F.col(export_key).alias("_key")).agg(F.max_by("_ts", "row_seq").alias("_new"))
    joined = visits.join(latest, visits[visit_key] == latest["_key"], "left")
    hit = F.col("deleted_at").isNull() & F.col("_new").isNotNull()
    moved = hit & ~F.col("_new").eqNullSafe(F.col("scheduled_date"))
    summary = joined.agg(F.count_if(hit).alias("matched"), F.count_if(moved).alias("updated"))
    updated = joined.withColumn("scheduled_date", F.when(hit, F.col("_new")).otherwise(F.col("scheduled_date"))) \
        .select(*visits.columns)
    return summary, updated


def member_upserts(members: DataFrame, export: DataFrame) -> DataFrame:
    """Export rows to upsert: first row per integer id with a real name."""
    rid = C.utrim(F.col("id"))
    number = F.when(rid.rlike(r"^[0-9]+$"), rid.try_cast("bigint"))  # null for text and for more digits than ids have
    ok = export.filter(valid_name(F.col("name")) & number.isNotNull())
    first = ok.groupBy(number.alias("erp_id")).agg(
        F.min_by(F.struct("name", "date_of_birth", "gender"), "row_seq").alias("r"))
    return first.select("erp_id", C.utrim(F.col("r.name")).alias("name"),
                        C.parse_iso_date(F.col("r.date_of_birth")).alias("date_of_birth"),
                        C.clean_gender(F.col("r.gender")).alias("gender"))


def apply_member_upserts(members: DataFrame, outcome: DataFrame, as_of: Column) -> DataFrame:
    """The member table after an upsert: updated live rows take the new values and
    ``updated_at``; inserted ids get new member ids after the largest one (in erp_id
    order) with both stamps set; tombstoned and unchanged rows stay as they are."""
    changes = outcome.filter(F.col("action") == "updated").select(
        "erp_id", *[F.col(c).alias(f"_new_{c}") for c in ("name", "date_of_birth", "gender")],
        F.lit(True).alias("_upd"))
    hit = F.col("_upd").isNotNull() & F.col("deleted_at").isNull()
    kept = members.join(changes, "erp_id", "left").select(*[
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in ("name", "date_of_birth", "gender")
        else F.when(hit, as_of).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c) for c in members.columns])
    top = members.agg(F.max("member_id")).first()[0] or 0
    fresh = numbered(outcome.filter(F.col("action") == "inserted").drop("member_id"), ["erp_id"], "member_id", top)
    values = {"member_id": F.col("member_id"), "erp_id": F.col("erp_id"), "name": F.col("name"),
              "date_of_birth": F.col("date_of_birth"), "gender": F.col("gender"),
              "created_at": as_of, "updated_at": as_of}
    inserted = fresh.select(*[values.get(c, F.lit(None)).cast(dict(members.dtypes)[c]).alias(c)
                              for c in members.columns])
    return kept.unionByName(inserted)


def purge_deleted(visits: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Live visits, and live lines whose visit is live."""
    kept_visits = live(visits)
    kept_lines = live(lines).join(kept_visits.select("visit_id"), "visit_id", "left_semi")
    return kept_visits, kept_lines
