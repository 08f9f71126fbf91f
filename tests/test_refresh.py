"""The daily run writes seven audited tables and puts them in force together."""

import datetime as dt
import os

import numpy as np
import pytest
from tidemark.operators.quality import written_table_audit


def test_audit_counts_copies_and_nulls(spark):
    rows = [("A", dt.date(2024, 1, 2), 1.0), ("A", dt.date(2024, 1, 2), 1.0), ("B", None, None), ("B", None, None), ("B", None, None), ("C", None, 1.0)]
    (found,) = written_table_audit(spark.createDataFrame(rows, "ticker string, bar_date date, x double"), "t").collect()
    assert tuple(found) == ("t", 6, 3, 3, dt.date(2024, 1, 2), dt.date(2024, 1, 2), 3, 4, False)
    (empty,) = written_table_audit(spark.createDataFrame([], "date date, x double"), "e").collect()
    assert tuple(empty) == ("e", 0, 2, None, None, None, 0, 0, False)
