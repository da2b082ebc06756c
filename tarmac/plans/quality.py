"""Data-quality and load jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import quality as Q
from tarmac.session import scratch_path
from tarmac.sources.tables import DOMAIN_TABLES, read_table, read_tables, write_table

ALL_TABLES = DOMAIN_TABLES + ("row_changes", "api_requests")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_constraints(read_tables(spark, data_dir, DOMAIN_TABLES))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphans(read_tables(spark, data_dir, DOMAIN_TABLES))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicates(read_tables(spark, data_dir, DOMAIN_TABLES))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.data_quality_report(read_tables(spark, data_dir, DOMAIN_TABLES))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_counts(read_tables(spark, data_dir, ALL_TABLES))


def reconcile_paid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reconcile_paid_amounts(read_table(spark, data_dir, "bookings"),
                                    read_table(spark, data_dir, "payments"))


def flight_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flight_load_factors(read_table(spark, data_dir, "flights"),
                                 read_table(spark, data_dir, "tickets"),
                                 read_table(spark, data_dir, "aircraft"))


def stale_pending_bookings(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    return Q.stale_pending_bookings(read_table(spark, data_dir, "bookings"),
                                    read_table(spark, data_dir, "customers"), as_of)


def load_domain_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Typed load of the ten domain tables into new versions, quarantining failing rows.

    Each table is read with its declared types and defaults, checked once, and
    written in one pass per output: passing rows to <out>/tables/<name> and
    failing rows, with the names of the rules they break, to
    <out>/quarantine/<name>. The input folder is never written. The result
    counts rows read, written and quarantined per table.
    """
    out = out_dir or scratch_path(spark, "load")
    counts = []
    for name in DOMAIN_TABLES:
        df = read_table(spark, data_dir, name)
        checked = df.withColumn("_failed", Q.broken_rules(name, df, with_lengths=False))
        good = checked.where(F.size("_failed") == 0).drop("_failed")
        bad = checked.where(F.size("_failed") > 0).withColumnRenamed("_failed", "failed_rules")
        write_table(good, f"{out}/tables/{name}")
        write_table(bad, f"{out}/quarantine/{name}")
        read = df.select(F.lit(1).alias("r"), F.lit(0).alias("w"), F.lit(0).alias("q"))
        written = spark.read.parquet(f"{out}/tables/{name}").select(
            F.lit(0).alias("r"), F.lit(1).alias("w"), F.lit(0).alias("q"))
        held = spark.read.parquet(f"{out}/quarantine/{name}").select(
            F.lit(0).alias("r"), F.lit(0).alias("w"), F.lit(1).alias("q"))
        counts.append(read.unionByName(written).unionByName(held).agg(
            F.lit(name).alias("table_name"), F.sum("r").cast("long").alias("rows_read"),
            F.sum("w").cast("long").alias("rows_written"),
            F.sum("q").cast("long").alias("rows_quarantined")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
