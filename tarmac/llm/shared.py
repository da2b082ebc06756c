"""Helpers shared by the corpus operators: settled tables, size-checked joins, name clashes."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators.common import settled


def ship(*modules: str) -> None:
    """Send the functions of these modules with each task, so executors need no copy of the package."""
    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])


ship(__name__)


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of `df` followed by more columns, given as in DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def light_batches(df: DataFrame) -> DataFrame:
    """`df`, after limiting the text that a task hands to Python at once to 8 MB, or one longer row."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df


def broadcast_if(df: DataFrame, rows: int, row_bytes: int = 64, limit: int = 64 << 20) -> DataFrame:
    """Hint a broadcast when a counted table is small; a shuffle join serves larger ones."""
    return F.broadcast(df) if rows * row_bytes <= limit else df
