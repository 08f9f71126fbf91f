"""tidemark: daily market time-series analytics as composable Spark DataFrame operators.

The library turns raw vendor bar replies, macroeconomic observations and JSON
fundamentals payloads into audited feature tables, reports, statistics and
forecast models.  Every operator is a plain ``DataFrame -> DataFrame`` (or
``Column``) function that runs over any number of series at once.

Sub-packages:

* ``tidemark.functions`` - scalar Column helpers (safe division, clipping, parsing).
* ``tidemark.sources``   - raw-table schemas, bar ingest, macro and payload parsing, sinks.
* ``tidemark.operators`` - windows, as-of joins, features, reports, quality checks,
  statistics, splits, forecasts, evaluation, models and regimes.
* ``tidemark.plans``     - end-to-end jobs that read a folder of raw tables.
* ``tidemark.streaming`` - incremental bar upserts, live snapshots and fundamentals ingest.
"""

__version__ = "0.1.0"
