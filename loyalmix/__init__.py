"""loyalmix: loyalty-member sales mix analytics for a chain of kiosk stores, on Spark.

The library answers one question at any scale: what share of each store's sales
comes from loyalty members over a range of local business days?  Orders roll up
to store-days, daily tables are kept current by incremental upserts, and range,
dashboard, map and export views are derived from either the raw orders or the
daily tables.

Sub-packages:

* ``functions``  - column expressions (business dates, ratios, rounding, labels)
* ``sources``    - declared-schema readers for orders, store dimensions, daily tables
                   and published exports
* ``operators``  - DataFrame -> DataFrame transformations (aggregates, filters,
                   views, reconciliations)
* ``plans``      - table-level jobs: sync, export, replay, reports
* ``streaming``  - Structured Streaming variants of the daily tables
"""

__version__ = "0.1.0"
