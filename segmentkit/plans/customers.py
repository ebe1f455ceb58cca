"""Customer-feature jobs: each takes a session and the folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import ahp, churn, features, scaling, scoring
from segmentkit.plans.context import Job
from segmentkit.sources.store import recorded, replace_scope, upsert
from segmentkit.sources.tables import live


def run_all_cancelled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown-status visits whose live lines are all cancelled."""
    t = Job(spark, data_dir).t
    return features.all_cancelled_visits(t.visit, t.visit_line)


def run_valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits that count as sales for customer features."""
    t = Job(spark, data_dir).t
    return features.valid_visits(t.visit, t.visit_line)


def run_reference_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency and age anchors."""
    return features.reference_dates(Job(spark, data_dir).t.visit)


def run_customer_lrfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member LRFM over valid visits, persisted to the store for later fits."""
    return Job(spark, data_dir).lrfm


def run_member_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per month of first visit and months since."""
    t = Job(spark, data_dir).t
    return features.member_cohorts(t.visit, t.visit_line)


def run_churn_prediction(spark: SparkSession, data_dir: str, days: int = churn.AWAY_DAYS, flag_from: float = 0.5) -> DataFrame:
    """Who stayed away in the latest ``days``, with the chance that earlier visits gave them.

    Stored are the quality of these chances (``churn_quality``) and the chance of every member to stay away from now
    on (``churn_scores``).  The stored segments take their churn flag from it: a chance of at least ``flag_from``.
    """
    job = Job(spark, data_dir)
    labelled = job.store.write("churn_labels", churn.churn_labels(job.t.visit, job.t.visit_line, days))
    scored = job.store.write("churn_backtest", churn.cross_fitted(labelled))
    job.store.write("churn_quality", churn.churn_quality(scored))
    now = churn.scored_by(labelled, job.lrfm).select("member_id", "churn_probability")
    now = job.store.write("churn_scores", recorded(now, "score_id"))
    if job.store.exists("customer_segments"):
        flags = now.select("member_id", (F.col("churn_probability") >= flag_from).alias("_churn"))
        segments = job.store.read("customer_segments")
        job.store.write("customer_segments", segments.join(flags, "member_id", "left").withColumn(
            "is_churn", F.coalesce("_churn", F.lit(False))).select(*segments.columns))
    return scored.select("member_id", "churned", "churn_probability")


def run_imputed_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in months of every LRFM member, imputing missing birth dates."""
    return Job(spark, data_dir).age


def run_paid_lrfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """LRFM over paid visits to a fixed date, zeros for members without history."""
    t = Job(spark, data_dir).t
    return features.paid_lrfm(t.member, t.visit)


def run_age_at_last_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole months from birth to the latest paid visit."""
    t = Job(spark, data_dir).t
    return features.age_at_last_paid(t.member, t.visit)


def run_service_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service RFM over all lines."""
    t = Job(spark, data_dir).t
    return features.service_rfm(t.visit, t.visit_line)


def run_segment_service_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service RFM per frequency segment on master services."""
    return Job(spark, data_dir).segment_rfm


def run_yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson transformed length, frequency and monetary."""
    return Job(spark, data_dir).yeo_johnson


def run_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the transformed features."""
    return Job(spark, data_dir).z


def run_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """LRFM scaled to [0, 1], recency reversed as a cost."""
    lrfm = Job(spark, data_dir).lrfm
    return scaling.min_max(lrfm, ["length", "recency", "frequency", "monetary"], cost=("recency",),
                           keep=["member_id"])


def run_survey_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison ratio of every survey answer."""
    return ahp.survey_judgements(Job(spark, data_dir).t.survey_response)


def run_ahp_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights per panel and context; accepted weights are upserted into the weight table."""
    job = Job(spark, data_dir)
    weights = job.store.write("ahp_weights_run", job.weights)
    accepted = weights.filter("accepted").select(
        "panel", "context", "w_length", "w_recency", "w_frequency", "w_monetary")
    table = "ahp_configuration"
    if job.store.exists(table):
        stored = job.store.read(table)
    else:
        stored = accepted.limit(0).withColumn("updated_at", F.current_timestamp())
    job.store.write(table, upsert(stored, accepted, ["panel", "context"],
                                  ["w_length", "w_recency", "w_frequency", "w_monetary"],
                                  F.current_timestamp()))
    return weights


def run_clv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """AHP-weighted customer value score."""
    return Job(spark, data_dir).clv


def run_saw_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAW score of services within each segment."""
    return Job(spark, data_dir).saw


def run_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked services per segment; the stored scores of each written segment are replaced."""
    job = Job(spark, data_dir)
    top = job.top.select("k_value", "cluster_id", "service_id", "rank", "is_top", "saw")
    table = "service_scores"
    stored = job.store.read(table) if job.store.exists(table) else top.limit(0)
    job.store.write(table, replace_scope(stored, top, ["k_value", "cluster_id"], top))
    return top.select("k_value", "cluster_id", "service_id", "rank", "is_top")


def run_variant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master scores copied to live variants."""
    job = Job(spark, data_dir)
    return scoring.variant_scores(job.top, job.t.service)


def run_discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount band per segment cluster."""
    return Job(spark, data_dir).bands


def run_adaptive_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal discount from CLV position within the cluster's band."""
    return Job(spark, data_dir).discounts


def run_discount_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts for all live members at K = 3 (0 without a segment)."""
    job = Job(spark, data_dir)
    requested = live(job.t.member).select("member_id")
    return scoring.discount_lookup(job.discounts, requested, k_value=3)


# Reference SQL (DuckDB dialect) over the input tables registered as views.
_VALID_VISITS_CTE = """
cancelled AS (
    SELECT l.visit_id
    FROM visit_line l JOIN visit v ON v.visit_id = l.visit_id
    WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL AND v.status IN ('UNKNOWN', 'unknown')
    GROUP BY l.visit_id
    HAVING count(*) = count(*) FILTER (WHERE l.status = 'CANCELED')
),
valid AS (
    SELECT visit_id, member_id, scheduled_date, total_price
    FROM visit
    WHERE deleted_at IS NULL AND status IN ('PAID', 'paid', 'UNKNOWN', 'unknown')
      AND visit_id NOT IN (SELECT visit_id FROM cancelled)
)"""

ALL_CANCELLED_VISITS_SQL = """
SELECT l.visit_id, count(*) AS lines
FROM visit_line l JOIN visit v ON v.visit_id = l.visit_id
WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL AND v.status IN ('UNKNOWN', 'unknown')
GROUP BY l.visit_id
HAVING count(*) = count(*) FILTER (WHERE l.status = 'CANCELED')
"""

VALID_VISITS_SQL = "WITH" + _VALID_VISITS_CTE + "\nSELECT * FROM valid"

REFERENCE_DATES_SQL = """
SELECT max(scheduled_date) AS recency_anchor, max(created_at) AS age_anchor
FROM visit WHERE deleted_at IS NULL
"""

CUSTOMER_LRFM_SQL = "WITH" + _VALID_VISITS_CTE + """,
anchor AS (SELECT max(scheduled_date) AS a FROM visit WHERE deleted_at IS NULL)
SELECT member_id,
       CAST(floor((epoch_us(max(scheduled_date)) - epoch_us(min(scheduled_date))) / 86400000000.0) AS BIGINT) AS length,
       CAST(floor((epoch_us(any_value(a)) - epoch_us(max(scheduled_date))) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       sum(total_price) AS monetary
FROM valid, anchor
GROUP BY member_id
"""

PAID_LRFM_SQL = """
WITH agg AS (
    SELECT member_id,
           CAST(floor((epoch_us(max(scheduled_date)) - epoch_us(min(scheduled_date))) / 86400000000.0) AS BIGINT) AS length,
           CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(scheduled_date))) / 86400000000.0)
                AS BIGINT) AS recency,
           count(*) AS frequency, sum(total_price) AS monetary
    FROM visit WHERE deleted_at IS NULL AND status = 'PAID' GROUP BY member_id)
SELECT m.member_id, coalesce(length, 0) AS length, coalesce(recency, 0) AS recency,
       coalesce(frequency, 0) AS frequency, coalesce(monetary, 0.0) AS monetary
FROM member m LEFT JOIN agg USING (member_id)
WHERE m.deleted_at IS NULL
"""

SERVICE_RFM_SQL = """
WITH anchor AS (SELECT max(scheduled_date) AS a FROM visit WHERE deleted_at IS NULL)
SELECT l.service_id,
       CAST(floor((epoch_us(any_value(a)) - epoch_us(max(v.scheduled_date))) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       sum(l.quantity * coalesce(l.sale_price, 0.0)) AS monetary
FROM visit_line l JOIN visit v ON v.visit_id = l.visit_id, anchor
WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL
GROUP BY l.service_id
"""

IMPUTED_AGE_SQL = "WITH" + _VALID_VISITS_CTE + """,
members AS (
    SELECT s.member_id, m.date_of_birth AS dob
    FROM (SELECT DISTINCT member_id FROM valid) s LEFT JOIN member m USING (member_id)
),
modal_year AS (
    SELECT year(dob) AS y FROM members WHERE dob IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
modal_month AS (
    SELECT month(dob) AS mo FROM members WHERE dob IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
filled AS (
    SELECT member_id,
           coalesce(dob, make_date(coalesce((SELECT y FROM modal_year), 2000),
                                   coalesce((SELECT mo FROM modal_month), 1), 1)) AS date_of_birth
    FROM members
),
anchor AS (SELECT max(created_at) AS a FROM visit WHERE deleted_at IS NULL)
SELECT member_id, date_of_birth,
       CAST(least(greatest(floor(floor((epoch_us(a) - epoch_us(CAST(date_of_birth AS TIMESTAMP))) / 86400000000.0)
                                 / 30.436875), 0), 1188) AS DOUBLE) AS age
FROM filled, anchor
"""

AGE_AT_LAST_PAID_SQL = """
WITH last_paid AS (
    SELECT member_id, CAST(max(created_at) AS DATE) AS e
    FROM visit WHERE deleted_at IS NULL AND status = 'PAID' GROUP BY member_id
),
months AS (
    SELECT m.member_id, m.date_of_birth AS b, p.e,
           (year(p.e) * 12 + month(p.e)) - (year(m.date_of_birth) * 12 + month(m.date_of_birth)) AS raw
    FROM member m LEFT JOIN last_paid p USING (member_id)
    WHERE m.deleted_at IS NULL
)
SELECT member_id,
       CAST(CASE WHEN b IS NULL OR e IS NULL OR e < b THEN 0
                 WHEN CAST(b + to_months(CAST(raw AS INTEGER)) AS DATE) > e THEN raw - 1
                 ELSE raw END AS INTEGER) AS age_months
FROM months
"""

_FREQUENCY_SEGMENTS_CTE = """
segments AS (
    SELECT 2 AS k_value, member_id, CASE WHEN count(*) <= 2 THEN 0 ELSE 1 END AS cluster_id
    FROM valid GROUP BY member_id
    UNION ALL
    SELECT 3, member_id, CASE WHEN count(*) = 1 THEN 0 WHEN count(*) <= 4 THEN 1 ELSE 2 END
    FROM valid GROUP BY member_id
)"""

SEGMENT_SERVICE_RFM_SQL = "WITH" + _VALID_VISITS_CTE + "," + _FREQUENCY_SEGMENTS_CTE + """,
anchor AS (SELECT max(scheduled_date) AS a FROM visit WHERE deleted_at IS NULL),
lines AS (
    SELECT s.k_value, s.cluster_id, coalesce(sv.master_service_id, l.service_id) AS service_id,
           v.scheduled_date, l.quantity * coalesce(l.sale_price, 0.0) AS amount
    FROM visit_line l
    JOIN visit v ON v.visit_id = l.visit_id
    JOIN segments s ON s.member_id = v.member_id
    LEFT JOIN service sv ON sv.service_id = l.service_id
    WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL
)
SELECT CAST(k_value AS INTEGER) AS k_value, CAST(cluster_id AS INTEGER) AS cluster_id, g.service_id,
       sv.item_name, g.recency, g.frequency, g.monetary
FROM (
    SELECT k_value, cluster_id, service_id,
           CAST(floor((epoch_us(any_value(a)) - epoch_us(max(scheduled_date))) / 86400000000.0) AS BIGINT) AS recency,
           count(*) AS frequency, sum(amount) AS monetary
    FROM lines, anchor GROUP BY k_value, cluster_id, service_id
) g LEFT JOIN service sv ON sv.service_id = g.service_id
"""

MIN_MAX_SQL = """
WITH f AS (SELECT * FROM ({lrfm})),
b AS (SELECT min(length) l0, max(length) l1, min(recency) r0, max(recency) r1,
             min(frequency) f0, max(frequency) f1, min(monetary) m0, max(monetary) m1 FROM f)
SELECT member_id,
       CASE WHEN l1 > l0 THEN (length - l0) / (l1 - l0) ELSE 0.0 END AS length,
       CASE WHEN r1 > r0 THEN (r1 - recency) / (r1 - r0) ELSE 0.0 END AS recency,
       CASE WHEN f1 > f0 THEN (frequency - f0) / (f1 - f0) ELSE 0.0 END AS frequency,
       CASE WHEN m1 > m0 THEN (monetary - m0) / (m1 - m0) ELSE 0.0 END AS monetary
FROM f, b
""".replace("{lrfm}", CUSTOMER_LRFM_SQL)

SURVEY_JUDGEMENTS_SQL = """
WITH answers AS (
    UNPIVOT (SELECT row_seq, panel, l_r, l_f, l_m, r_f, r_m, f_m, p_r_f, p_r_m, p_f_m FROM survey_response)
    ON l_r, l_f, l_m, r_f, r_m, f_m, p_r_f, p_r_m, p_f_m INTO NAME question VALUE answer
),
questions AS (
    SELECT s.row_seq, s.panel, q.question, a.answer
    FROM survey_response s
    CROSS JOIN (VALUES ('l_r'), ('l_f'), ('l_m'), ('r_f'), ('r_m'), ('f_m'), ('p_r_f'), ('p_r_m'), ('p_f_m'))
        q(question)
    LEFT JOIN answers a ON a.row_seq = s.row_seq AND a.question = q.question
)
SELECT row_seq, panel, question,
       CASE trim(answer)
           WHEN 'Sangat Setuju' THEN 5.0 WHEN 'Setuju' THEN 4.0 WHEN 'Cukup Setuju' THEN 3.0
           WHEN 'Agak Setuju' THEN 2.0 WHEN 'Netral' THEN 1.0 WHEN 'Agak Tidak Setuju' THEN 1.0 / 2
           WHEN 'Cukup Tidak Setuju' THEN 1.0 / 3 WHEN 'Tidak Setuju' THEN 1.0 / 4
           WHEN 'Sangat Tidak Setuju' THEN 1.0 / 5
           ELSE CASE WHEN regexp_full_match(trim(answer), '[0-9]+(\\.[0-9]+)?')
                          AND CAST(trim(answer) AS DOUBLE) >= 1 THEN CAST(trim(answer) AS DOUBLE)
                     ELSE 1.0 END
       END AS ratio
FROM questions
"""

DISCOUNT_BANDS_SQL = "WITH" + _VALID_VISITS_CTE + "," + _FREQUENCY_SEGMENTS_CTE + """
SELECT DISTINCT CAST(k_value AS INTEGER) AS k_value, CAST(cluster_id AS INTEGER) AS cluster_id,
       CASE WHEN cluster_id = 0 THEN 0.0 ELSE 10.0 END AS min_discount_percent,
       CASE WHEN cluster_id = 0 THEN 5.0 ELSE 20.0 END AS max_discount_percent
FROM segments
"""

MEMBER_COHORTS_SQL = "WITH" + _VALID_VISITS_CTE + """,
active AS (SELECT DISTINCT member_id, date_trunc('month', scheduled_date) AS month FROM valid),
first AS (SELECT member_id, min(month) AS cohort FROM active GROUP BY member_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
grid AS (
    SELECT cohort, cohort_size, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(month) FROM active)))) AS step
    FROM sizes
),
back AS (
    SELECT cohort, date_diff('month', cohort, month) AS step, count(*) AS members
    FROM active JOIN first USING (member_id) GROUP BY ALL
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(step AS INTEGER) AS month_offset, cohort_size,
       coalesce(members, 0) AS active_members, coalesce(members, 0) / cohort_size AS retention
FROM grid LEFT JOIN back USING (cohort, step)
"""
