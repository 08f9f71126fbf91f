"""Shared lineage of the derived tables of one data folder.

:class:`MarketData` builds each derived table lazily from the raw tables of
``data_dir``: bars, metrics, macro tables, fundamentals, profiles, the model
table, training and serving features and the analysis table.  Jobs compose
these instead of re-declaring their lineage.

Stage tables: like the original staged pipeline (each step writes a table the
next step reads), the core derived tables are written once as Parquet under
the cluster's shared ``spark.checkpoint.dir`` and read back by every later
job of the session.  A stage is keyed by the data folder and a fingerprint
of its raw files (sizes and modification times), so changed inputs give new
stages; a stage is reused only when its write completed (``_SUCCESS``).
Without a checkpoint folder, jobs run from the raw tables.

Metrics, model table and training features are each computed from the bars in
one pass: a series is shuffled once as narrow bars, and all windows of the steps
between follow on the same partitions.  Splits are no tables of their own; they
are filters on the day over the stored training features.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import features as feat
from tidemark.session import ship_package
from tidemark.operators import splits
from tidemark.sources import bars as bars_src
from tidemark.sources import macro as macro_src
from tidemark.sources import payloads as payload_src
from tidemark.sources.tables import SCHEMAS, read_raw, table_path

_SHARED: dict[tuple[str, str, str], "MarketData"] = {}
#: Part of every stage path; raise it when a derived table changes, so that older stages are not read.
STAGE_VERSION = 4


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash of the raw tables' sizes and modification times (through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [os.path.abspath(data_dir) if "://" not in data_dir else data_dir]
    for name in sorted(SCHEMAS):
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(hconf)
        if not fs.exists(p):
            parts.append(f"{name}:absent")
            continue
        st = fs.getFileStatus(p)
        summary = fs.getContentSummary(p)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class MarketData:
    """Raw and derived tables of one data folder; with ``tables_dir`` the derived ones are built anew in that folder."""

    def __init__(self, spark: SparkSession, data_dir: str, stage_root: str | None = None, tables_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        ship_package(spark)
        root = stage_root if stage_root is not None else spark.conf.get("spark.checkpoint.dir", None)
        self.stage_dir = self.tables_dir = tables_dir
        if root and not tables_dir:
            self.stage_dir = os.path.join(root, f"tidemark-stages-{STAGE_VERSION}", _fingerprint(spark, data_dir))

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str) -> "MarketData":
        """The session's instance for the present contents of ``data_dir``, so stage tables are built once for them."""
        key = (spark.sparkContext.applicationId, data_dir, _fingerprint(spark, data_dir))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, data_dir)
        return _SHARED[key]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def _stage(self, name: str, build) -> DataFrame:
        """Write ``build()`` once as a stage table and read it back; plain lineage without a stage folder."""
        if self.stage_dir is None:
            return build()
        path = os.path.join(self.stage_dir, name)
        if not self.is_written(path):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def is_written(self, path: str) -> bool:
        """Whether a table was written to ``path`` completely, by this session or an earlier one."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    @cached_property
    def bars(self) -> DataFrame:
        return self._stage("bars", lambda: bars_src.ingest_bars(self.raw("price_bars")))

    @cached_property
    def rejected(self) -> DataFrame:
        return bars_src.rejected_bars(self.raw("price_bars"))

    @cached_property
    def metrics(self) -> DataFrame:
        return self._stage("metrics", lambda: feat.price_metrics(self.bars))

    @cached_property
    def macro_daily(self) -> DataFrame:
        return self._stage("macro_daily", lambda: macro_src.macro_daily(self.raw("macro_observations")))

    @cached_property
    def trading_day_macro(self) -> DataFrame:
        return macro_src.trading_day_macro(self.raw("macro_observations"), self.bars)

    @cached_property
    def fundamentals(self) -> DataFrame:
        return self._stage("fundamentals", lambda: payload_src.parse_fundamentals(self.raw("vendor_payloads")))

    @cached_property
    def profiles(self) -> DataFrame:
        return self._stage("profiles", lambda: payload_src.parse_profiles(self.raw("vendor_payloads")))

    @cached_property
    def model(self) -> DataFrame:
        return self._stage("model", self._model_rows)

    def _model_rows(self) -> DataFrame:
        """The model table from the bars in one pass; tables that are all built anew follow from one another as written."""
        if self.tables_dir:
            return feat.model_table(self.metrics, self.macro_daily)
        return feat.model_table(feat.price_metrics(self.bars), self.macro_daily)

    @cached_property
    def _training_rows(self) -> DataFrame:
        """Training features with ``return_ma_20``; what one row alone tells is left out and worked out by readers."""
        stored = self._stage("training_rows", lambda: splits.with_return_mean(feat.training_features(self._model_rows())).drop(*feat.ROW_COLUMNS))
        return stored.withColumns(feat.row_features()).select(*feat.TRAINING_COLUMNS, "return_ma_20")

    @cached_property
    def training(self) -> DataFrame:
        if self.tables_dir:
            return self._stage("training", lambda: feat.training_features(self.model))
        return self._training_rows.select(*feat.TRAINING_COLUMNS)

    @cached_property
    def training_series(self) -> DataFrame:
        """Training features straight from the bars: windows over a ticker's rows follow where these lie, without moving them again."""
        return feat.training_features(self._model_rows())

    @cached_property
    def serving(self) -> DataFrame:
        return self._stage("serving", lambda: feat.serving_features(self.bars))

    @cached_property
    def scoring(self) -> DataFrame:
        """Model inputs of every bar by the training formulas, without macro values."""
        return self._stage("scoring", lambda: feat.scoring_features(self.metrics))

    @cached_property
    def analysis(self) -> DataFrame:
        return self._stage(
            "analysis",
            lambda: feat.analysis_dataset(self.bars, self.fundamentals, self.raw("valuation_marks"), self.macro_daily),
        )

    @cached_property
    def training_split(self) -> DataFrame:
        """Training features with the pooled and per-ticker 80/20 chronological splits."""
        return splits.time_split(self.training)

    @cached_property
    def return_split(self) -> DataFrame:
        """Return-model rows (``return_ma_20`` defined) with their own pooled split."""
        return splits.with_pooled_split(self._training_rows.where("return_ma_20 is not null"))
