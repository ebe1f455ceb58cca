"""Shared, lazily built intermediate tables of one job run over a folder of inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from segmentkit.operators import ahp, clustering, features, scaling, scoring
from segmentkit.sources.store import SnapshotStore
from segmentkit.sources.tables import Tables


class Job:
    """Inputs and derived tables for one run.

    Derived tables are built once per run.  The customer feature table is written to
    the shared store and read back, which persists it for the iterative fits that follow
    and cuts its lineage, so a lost executor costs a re-read, not a recomputation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, panel: str = scoring.DEFAULT_PANEL,
                 store: SnapshotStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.panel = panel
        self.t = Tables(spark, data_dir)
        self._store = store

    @cached_property
    def store(self) -> SnapshotStore:
        return self._store or SnapshotStore.of(self.spark, self.data_dir)

    # customer features -------------------------------------------------------------
    @cached_property
    def lrfm(self) -> DataFrame:
        return self.store.write("customer_lrfm", features.customer_lrfm(self.t.visit, self.t.visit_line))

    @cached_property
    def yeo_johnson(self) -> DataFrame:
        return scaling.yeo_johnson(self.lrfm)

    @cached_property
    def z(self) -> DataFrame:
        return scaling.z_score(self.yeo_johnson)

    @cached_property
    def z_fit(self) -> DataFrame:
        """The z-scores written once, so iterative fits scan a small stored table."""
        return self.store.write("customer_z", self.z)

    @cached_property
    def segment_points(self) -> DataFrame:
        """(k_value, member_id, cluster_id, z columns) of the frequency segments."""
        return self.band_segments.join(self.z_fit, "member_id")

    @cached_property
    def flags(self) -> DataFrame:
        return clustering.above_average_flags(self.band_segments, self.lrfm, with_means=True)

    @cached_property
    def labels(self) -> DataFrame:
        return clustering.label_clusters(self.flags, self.t.segment_taxonomy)

    @cached_property
    def age(self) -> DataFrame:
        return features.imputed_age(self.lrfm, self.t.member, self.t.visit)

    @cached_property
    def band_segments(self) -> DataFrame:
        return features.frequency_band_segments(self.lrfm)

    # weights and scores ------------------------------------------------------------
    @cached_property
    def weights(self) -> DataFrame:
        return ahp.ahp_weights(self.t.survey_response)

    @cached_property
    def lrfm_weights(self) -> dict[str, float]:
        return scoring.weight_values(self.weights, self.panel, "LRFM")

    @cached_property
    def product_weights(self) -> dict[str, float]:
        return scoring.weight_values(self.weights, self.panel, "PRODUCT")

    @cached_property
    def clv(self) -> DataFrame:
        return scoring.clv_score(self.z, self.lrfm_weights)

    @cached_property
    def segment_rfm(self) -> DataFrame:
        """Written once: scores, their bounds and the names of the best services all read it."""
        return self.store.write("segment_service_rfm", features.segment_service_rfm(
            self.t.visit, self.t.visit_line, self.t.service, self.band_segments))

    @cached_property
    def saw(self) -> DataFrame:
        return scoring.saw_score(self.segment_rfm, self.product_weights)

    @cached_property
    def top(self) -> DataFrame:
        return scoring.top_services(self.saw)

    @cached_property
    def bands(self) -> DataFrame:
        return scoring.discount_bands(self.band_segments)

    @cached_property
    def discounts(self) -> DataFrame:
        return scoring.adaptive_discount(self.band_segments, self.clv, self.bands)
