"""Ledger jobs replaying the stored change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import ledgers as L
from tarmac.sources.tables import read_table


def seat_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.seat_inventory(read_table(spark, data_dir, "row_changes"),
                            read_table(spark, data_dir, "flights"))


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.payment_ledger(read_table(spark, data_dir, "row_changes"),
                            read_table(spark, data_dir, "bookings"))
