"""Audit rows: what was done by request, and what differs between two versions of a table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT = ("request_id", "table_name", "record_id", "action", "user_id", "old_data", "new_data")


def audit_rows(parts: Iterable[DataFrame], requests: DataFrame) -> DataFrame:
    """The audit rows of several operators, each with its request's address, agent and time."""
    rows = reduce(DataFrame.union, [p.select(*AUDIT) for p in parts])
    asked = requests.select("request_id", F.col("client_ip").alias("ip_address"), "user_agent", F.col("requested_at").alias("created_at"))
    return rows.join(asked, "request_id")


def _json_value(column: str, kind: T.DataType) -> Column:
    """A value as JSON text: times in UTC to the microsecond, decimals as numbers, null as null."""
    value = F.col(column)
    if isinstance(kind, T.TimestampType):
        value = F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    elif isinstance(kind, T.DateType):
        value = F.date_format(value, "yyyy-MM-dd")
    text = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
    return F.substring(text, F.lit(6), F.length(text) - 6)  # what stands between {"v": and }


def table_changes(old: DataFrame, new: DataFrame, key: str, name: str, ignored: Iterable[str] = ("updated_at",)) -> DataFrame:
    """(table_name, record_id, action, old_data, new_data) of every row that differs between two versions.

    Rows are matched by their unique `key`. INSERT and DELETE show the whole
    row, UPDATE only the fields that changed, as JSON objects. `ignored`
    columns neither count nor appear, and a column that one version lacks is
    null there. Times are written in UTC, whatever the session's zone shows.

    Both sides are cut to a digest of each row first, so only keys whose digests
    differ bring their values along.
    """
    kinds = {f.name: f.dataType for f in [*old.schema.fields, *new.schema.fields]}
    compared = [c for c in kinds if c != key and c not in set(ignored)]

    def texts(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(key, *((_json_value(c, kinds[c]) if c in have else F.lit("null")).alias(c) for c in compared))

    def digest(df: DataFrame, side: str) -> DataFrame:
        return df.select(key, F.sha2(F.to_json(F.struct(*compared)), 256).alias(side))

    old, new = texts(old), texts(new)
    differ = (digest(old, "_old").join(digest(new, "_new"), key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
              .select(key, F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE").otherwise("UPDATE").alias("action")))
    sides = [df.select(key, F.struct(*compared).alias(side)) for df, side in ((old, "o"), (new, "n"))]
    rows = differ.join(sides[0], key, "left").join(sides[1], key, "left")

    def shown(side: str, missing: str) -> Column:
        fields = [(F.lit(key), F.col(key).cast("string"), F.col("action") != "UPDATE")]
        fields += [(F.lit(c), F.col(f"{side}.{c}"), (F.col("action") != "UPDATE") | (F.col(f"o.{c}") != F.col(f"n.{c}"))) for c in compared]
        parts = F.array_compact(F.array(*(F.when(show, F.concat(F.lit('"'), field, F.lit('":'), text)) for field, text, show in fields)))
        return F.when(F.col("action") != missing, F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")))

    return rows.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("record_id"), "action",
                       shown("o", "INSERT").alias("old_data"), shown("n", "DELETE").alias("new_data"))
