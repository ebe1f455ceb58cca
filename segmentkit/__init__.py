"""segmentkit: customer analytics for a multi-branch service business on Spark.

The package turns raw sales exports into a clean star schema, merges near-duplicate
services, profiles data quality and computes length, recency, frequency and monetary
(LRFM) features.  From those it derives survey-weighted customer value scores,
k-means and fuzzy c-means segments with validity statistics, service rankings,
adaptive discounts per segment and bundle recommendations from association rules.

Layout:

* ``sources``   - reading tables and text exports, and the snapshot store that writes results
* ``functions`` - column expressions (parsers, date arithmetic, statistics)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs over a folder of input tables
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
