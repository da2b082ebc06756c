"""The API request log: one row per request, bodies parsed once.

A request may be logged twice with identical values, so requests are keyed by
request_id. Filtering by kind happens before the de-duplicating shuffle, and
the kind test is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import json as J
from tarmac.sources.tables import read_table


def distinct_requests(log: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """One row per request_id, optionally of the given kinds, with the body parsed as `v`."""
    if kinds is not None:
        log = log.where(F.col("kind").isin(list(kinds)))
    return log.dropDuplicates(["request_id"]).withColumn("v", J.parse("body"))


def request_log(spark: SparkSession, data_dir: str,
                kinds: Iterable[str] | None = None) -> DataFrame:
    """Distinct logged requests read from a data folder."""
    return distinct_requests(read_table(spark, data_dir, "api_requests"), kinds)
