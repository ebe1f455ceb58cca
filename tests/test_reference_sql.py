"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import pandas as pd
import pytest

from segmentkit.plans import bundles, catalog, cleansing, customers, reports, segments, warehouse

CASES = [
    (customers.run_all_cancelled_visits, customers.ALL_CANCELLED_VISITS_SQL, ["visit_id"]),
    (customers.run_valid_visits, customers.VALID_VISITS_SQL, ["visit_id"]),
    (customers.run_reference_dates, customers.REFERENCE_DATES_SQL, []),
    (customers.run_customer_lrfm, customers.CUSTOMER_LRFM_SQL, ["member_id"]),
    (customers.run_paid_lrfm, customers.PAID_LRFM_SQL, ["member_id"]),
    (customers.run_service_rfm, customers.SERVICE_RFM_SQL, ["service_id"]),
    (customers.run_imputed_age, customers.IMPUTED_AGE_SQL, ["member_id"]),
    (customers.run_age_at_last_paid, customers.AGE_AT_LAST_PAID_SQL, ["member_id"]),
    (customers.run_segment_service_rfm, customers.SEGMENT_SERVICE_RFM_SQL, ["k_value", "cluster_id", "service_id"]),
    (customers.run_min_max, customers.MIN_MAX_SQL, ["member_id"]),
    (customers.run_survey_judgements, customers.SURVEY_JUDGEMENTS_SQL, ["row_seq", "question"]),
    (customers.run_discount_bands, customers.DISCOUNT_BANDS_SQL, ["k_value", "cluster_id"]),
    (reports.run_monthly_unknown_trend, reports.MONTHLY_UNKNOWN_TREND_SQL, ["month"]),
    (reports.run_status_counts, reports.STATUS_COUNTS_SQL, ["table_name", "status"]),
    (cleansing.run_clean_gender, cleansing.CLEAN_GENDER_SQL, ["row_seq"]),
    (cleansing.run_clean_durations, cleansing.CLEAN_DURATIONS_SQL, ["table_name", "row_seq"]),
    (cleansing.run_clean_prices, cleansing.CLEAN_PRICES_SQL, ["row_seq"]),
    (cleansing.run_clean_amounts, cleansing.CLEAN_AMOUNTS_SQL, ["row_seq"]),
    (cleansing.run_clean_timestamps, cleansing.CLEAN_TIMESTAMPS_SQL, ["row_seq"]),
    (cleansing.run_mask_names, cleansing.MASK_NAMES_SQL, ["member_id"]),
    (cleansing.run_pseudonymize_respondents, cleansing.PSEUDONYMIZE_RESPONDENTS_SQL, ["row_seq"]),
    (cleansing.run_scrub_brand, cleansing.SCRUB_BRAND_SQL, ["row_seq"]),
    (reports.run_histogram, reports.HISTOGRAM_SQL, ["bin"]),
    (reports.run_time_histogram, reports.TIME_HISTOGRAM_SQL, ["bin"]),
    (reports.run_density_curve, reports.DENSITY_CURVE_SQL, ["point"]),
    (reports.run_profile_datetime, reports.PROFILE_DATETIME_SQL, ["table_name", "column_name"]),
    (reports.run_segment_share, reports.SEGMENT_SHARE_SQL, ["group_name"]),
    (reports.run_scenario_share, reports.SCENARIO_SHARE_SQL, ["k_value", "group_name"]),
    (reports.run_scenario_crosstab, reports.SCENARIO_CROSSTAB_SQL, ["group_name", "k_value"]),
    (warehouse.run_union_paged_exports, warehouse.UNION_PAGED_EXPORTS_SQL, ["id"]),
    (warehouse.run_header_lookup, warehouse.HEADER_LOOKUP_SQL, ["customer", "invoice_date"]),
    (warehouse.run_inferred_services, warehouse.INFERRED_SERVICES_SQL, ["item_name"]),
    (warehouse.run_build_visits, warehouse.BUILD_VISITS_SQL, ["client", "visit_date"]),
    (warehouse.run_purge_deleted_visits, warehouse.PURGE_DELETED_VISITS_SQL, ["line_id"]),
    (catalog.run_rollup_to_master, catalog.ROLLUP_TO_MASTER_SQL, ["line_id"]),
    (catalog.run_undo_masters, catalog.UNDO_MASTERS_SQL, ["service_id"]),
    (catalog.run_service_branch_links, catalog.SERVICE_BRANCH_LINKS_SQL, ["service_id", "location_id"]),
    (warehouse.run_warehouse_load, warehouse.WAREHOUSE_LOAD_SQL, ["customer_erp_id", "scheduled_date"]),
    (warehouse.run_refresh_gender, warehouse.REFRESH_GENDER_SQL, ["member_id"]),
    (warehouse.run_refresh_category, warehouse.REFRESH_CATEGORY_SQL, ["service_id"]),
    (segments.run_above_average_flags, segments.ABOVE_AVERAGE_FLAGS_SQL, ["k_value", "cluster_id"]),
    (segments.run_label_clusters, segments.LABEL_CLUSTERS_SQL, ["k_value", "cluster_id"]),
    (segments.run_cluster_summary, segments.CLUSTER_SUMMARY_SQL, ["k_value", "cluster_id"]),
    (segments.run_cluster_patterns, segments.CLUSTER_PATTERNS_SQL, ["k_value", "cluster_id"]),
    (bundles.run_session_baskets, bundles.SESSION_BASKETS_SQL, ["visit_id", "minute"]),
    (reports.run_export_profile, reports.EXPORT_PROFILE_SQL, ["table_name", "column_name"]),
    (reports.run_profile_categorical, reports.PROFILE_CATEGORICAL_SQL, ["table_name", "column_name", "rank"]),
    (reports.run_outlier_report, reports.OUTLIER_REPORT_SQL, ["table_name", "column_name"]),
    (warehouse.run_refresh_description, warehouse.REFRESH_DESCRIPTION_SQL, ["service_id"]),
    (warehouse.run_refresh_line_items, warehouse.REFRESH_LINE_ITEMS_SQL, ["line_id"]),
    (warehouse.run_refresh_schedule, warehouse.REFRESH_SCHEDULE_SQL, []),
    (warehouse.run_retire_services, warehouse.RETIRE_SERVICES_SQL, ["service_id"]),
    (customers.run_member_cohorts, customers.MEMBER_COHORTS_SQL, ["cohort_month", "month_offset"]),
    (segments.run_label_clusters_manual, segments.LABEL_CLUSTERS_MANUAL_SQL, ["k_value", "cluster_id"]),
    (segments.run_segment_migration, segments.SEGMENT_MIGRATION_SQL, ["k_value", "old_segment", "new_segment"]),
    (bundles.run_rule_graph_degree, bundles.RULE_GRAPH_DEGREE_SQL, ["k_value", "cluster_id", "service_id"]),
]


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None) if getattr(out[c].dt, "tz", None) is None \
                else out[c].dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = out[c].astype("datetime64[us]")
        elif out[c].dtype == object and out[c].notna().any() and \
                out[c].dropna().map(lambda v: isinstance(v, (datetime.date, pd.Timestamp))).all():
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    if key:
        out = out.sort_values(key).reset_index(drop=True)
    return out


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql, key):
    got = normalise(job(spark, sf_mid).toPandas(), key)
    want = normalise(duck_result(sf_mid, sql), key)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for c in got.columns:
        if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c]):
            assert got[c].astype(float).fillna(-1e300).to_numpy() == pytest.approx(
                want[c].astype(float).fillna(-1e300).to_numpy(), rel=1e-9, abs=1e-6), c
        else:
            assert got[c].astype(object).where(got[c].notna(), None).tolist() == \
                want[c].astype(object).where(want[c].notna(), None).tolist(), c
