"""Warehouse rules on test tables and small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from segmentkit.operators import warehouse as W
from segmentkit.plans import warehouse as plans
from segmentkit.sources.store import SnapshotStore
from segmentkit.sources.tables import Tables


def test_every_line_loads_or_is_rejected(spark, sf_small):
    t = Tables(spark, sf_small)
    loaded = W.counted_lines(t.line_export, W.export_customers(t.member_export), t.branch_site)
    rejected = W.rejected_lines(t.line_export, t.member_export, t.branch_site)
    seqs = [r.row_seq for r in loaded.select("row_seq").union(rejected.select("row_seq")).collect()]
    assert sorted(seqs) == sorted(r.row_seq for r in t.line_export.select("row_seq").collect())


def test_rejection_names_every_reason(spark):
    # made-up lines, each failing the tests its reference names
    lines = spark.createDataFrame([
        (1, "none", " Ana ", 1, "Swim", "2024-05-01"), (2, "client", "ana", 1, "Swim", "2024-05-01"),
        (3, "branch,service", "Ana", None, " ", "2024-05-01"), (4, "client,date", None, 1, "Swim", "2024-02-30"),
    ], "row_seq long, ref_no string, client string, branch_id long, service string, scheduled_date string")
    members = spark.createDataFrame([(1, 1, "7", "Ana", None, None), (2, 1, "8", "nan", None, None)],
                                    "row_seq long, page int, id string, name string, date_of_birth string, gender string")
    sites = spark.createDataFrame([(1,)], "location_id long")
    got = W.rejected_lines(lines, members, sites).collect()
    assert {r.row_seq for r in got} == {2, 3, 4}
    assert all(",".join(r.reasons) == r.ref_no for r in got)


def test_retirement_follows_the_catalogue(spark):
    gone = dt.datetime(2024, 1, 1)
    services = spark.createDataFrame(
        [(1, 10, None), (2, 11, None), (3, 10, gone), (4, 12, gone), (5, None, None)],
        "service_id long, erp_item_id long, deleted_at timestamp")
    catalog = spark.createDataFrame([(" 10 ",), ("10",), ("",), (None,)], "item_id string")
    got = {r.service_id: r.action for r in W.retire_services(services, catalog).collect()}
    assert got == {1: None, 2: "tombstone", 3: "restore", 4: None, 5: None}


def test_upserted_members_get_ids_after_the_largest(spark):
    day, gone = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # made-up members: 10 is live, 11 was deleted
    members = spark.createDataFrame(
        [(7, 10, "Ana", None, "F", day, day, None), (9, 11, "Ben", None, "M", day, day, gone)],
        "member_id long, erp_id long, name string, date_of_birth date, gender string, created_at timestamp, "
        "updated_at timestamp, deleted_at timestamp")
    outcome = spark.createDataFrame(
        [(10, "Anna", None, "F", "updated"), (11, "Benn", None, "M", "updated"),
         (30, "Cleo", None, "F", "inserted"), (20, "Dan", None, "M", "inserted")],
        "erp_id long, name string, date_of_birth date, gender string, action string")
    got = {r.erp_id: (r.member_id, r.name) for r in W.apply_member_upserts(members, outcome, F.lit(gone)).collect()}
    assert got == {10: (7, "Anna"), 11: (9, "Ben"), 20: (10, "Dan"), 30: (11, "Cleo")}


def test_new_categories_that_differ_in_case_are_one(spark, tmp_path):
    # made-up services and catalogue rows; only "Spa" exists before
    spark.createDataFrame(
        [(1, "Swim", None, None), (2, "Float", None, None), (3, "Bath", "Spa", None)],
        "service_id long, item_name string, category_name string, deleted_at timestamp",
    ).write.parquet(str(tmp_path / "service.parquet"))
    spark.createDataFrame(
        [(1, "swim", "Water Fun"), (2, "float ", "water fun"), (3, "bath", "SPA")],
        "row_seq long, item_name string, treatment_name string",
    ).write.parquet(str(tmp_path / "catalog_export.parquet"))
    got = {r.service_id: (r.category_name, r.created) for r in plans.run_refresh_category(spark, str(tmp_path)).collect()}
    assert got == {1: ("Water Fun", True), 2: ("water fun", True), 3: ("Spa", False)}
    store = SnapshotStore.of(spark, str(tmp_path))
    assert [r.name for r in store.read("new_categories").collect()] == ["Water Fun"]
    assert {r.service_id: r.category_name for r in store.read("service").collect()} == {
        1: "Water Fun", 2: "Water Fun", 3: "Spa"}


def test_ids_that_no_member_can_have_are_left_out(spark):
    export = spark.createDataFrame([(1, " 7 ", "Made Up", "2020-01-02", "M"), (2, "9" * 20, "Too Long", None, None), (3, "x1", "No Number", None, None)],
                                   "row_seq long, id string, name string, date_of_birth string, gender string")
    assert [r.erp_id for r in W.member_upserts(None, export).collect()] == [7]
