"""A store of table versions that are published together.

Tables are first written to a folder of their own, which no reader looks at. One
small file, written last, then names that folder as the newest version. It
appears whole or not at all, so readers see either all tables of a version or
those of the version before, also when a job stops half way.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.tables import schema

# Tables that grow without end, and the time by whose month they are laid out.
MONTHLY = {"flights": "departure_time", "bookings": "booking_date", "tickets": "issued_at", "payments": "paid_at",
           "row_changes": "changed_at", "api_requests": "requested_at"}
VERSIONS = "version long, folder string, tables array<string>"


def utc_month(time: Column) -> Column:
    """YYYY-MM of a timestamp in UTC, whatever the session's zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "yyyy-MM")


def newest_version(spark: SparkSession, store: str) -> tuple[int, str, list[str]] | None:
    """Number, folder and tables of the version that readers see; None before the first."""
    try:
        rows = spark.read.schema(VERSIONS).json(f"{store}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = rows.orderBy(F.desc("version"), F.desc("folder")).first()
    return (row.version, row.folder, row.tables) if row else None


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> int:
    """Write `tables` as the store's next version and return its number.

    Tables of MONTHLY get a folder for each month, of even-sized files. Tables
    of the version before that are not among the given ones are not carried over.
    """
    folder = f"tables/{uuid.uuid4().hex}"
    for name, df in tables.items():
        path = f"{store}/{folder}/{name}"
        if name in MONTHLY:
            df = df.withColumn("month", utc_month(F.col(MONTHLY[name]))).hint("rebalance", "month")
            df.write.partitionBy("month").parquet(path)
        else:
            df.write.parquet(path)
    before = newest_version(spark, store)
    version = before[0] + 1 if before else 1
    row = spark.createDataFrame([(version, folder, sorted(tables))], VERSIONS)
    row.coalesce(1).write.mode("append").json(f"{store}/published")
    return version


def read_published(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the newest version. Those of MONTHLY have a column `month`; a filter on it reads only its files."""
    found = newest_version(spark, store)
    if not found or name not in found[2]:
        raise ValueError(f"{store} has no published table {name}")
    shape = schema(name)
    if name in MONTHLY:
        shape = T.StructType([*shape.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(shape).parquet(f"{store}/{found[1]}/{name}")


def published_rows(spark: SparkSession, store: str) -> DataFrame:
    """(table_name, month, row_count) of the newest version; month is `all` where tables are not laid out by month."""
    counts = None
    for name in newest_version(spark, store)[2]:
        table = read_published(spark, store, name)
        rows = (table.groupBy("month").agg(F.count("*").alias("row_count")) if name in MONTHLY
                else table.agg(F.lit("all").alias("month"), F.count("*").alias("row_count")))
        rows = rows.select(F.lit(name).alias("table_name"), "month", "row_count")
        counts = rows if counts is None else counts.union(rows)
    return counts
