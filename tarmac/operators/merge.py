"""Table merges: id assignment, idempotent inserts, upserts, guarded updates.

Tables are immutable DataFrames; every merge returns the new version (or the
changed rows) and the caller writes it to a fresh path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.common import settled, small


def current_max(df: DataFrame, col: str) -> int:
    """Largest value of an id column (0 for an empty table): one number to the driver."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def number_within(rows: DataFrame, group: list[str], order: list[str],
                  name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... per group in `order`, in parallel whatever the groups' sizes.

    Rows are dealt to tasks by range of (group, order) and written once with
    their place in the task. A group's rows in earlier tasks are then added from
    a table with one row per group and task, so no group is one task's work.
    The numbering is the same on every run when the order is total.
    """
    spread = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = settled(spread.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_at", 33)
    pieces = placed.groupBy(*(F.col(c).alias(f"_{c}") for c in group), task.alias("_task")).agg(
        F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*(f"_{c}" for c in group)).orderBy("_task")
              .rowsBetween(Window.unboundedPreceding, -1))
    pieces = settled(pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"),
                     "numbered-pieces")
    same = F.col("_task") == task
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (placed.join(small(pieces), same)
            .withColumn(name, F.col("_before") + F.col("_at") - F.col("_start") + 1)
            .select(*rows.columns, name))


def assign_ids(rows: DataFrame, order: list[str], base: int, id_col: str) -> DataFrame:
    """Give rows ids base+1, base+2, ... in `order` (see number_within)."""
    return number_within(rows, [], order, "_pos").withColumn(id_col, F.col("_pos") + base).drop("_pos")


def first_per_key(rows: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Keep the first row per key in the given order (the earliest in-batch duplicate wins)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str], order: list[str | Column],
                   parent: DataFrame | None = None, parent_keys: list[str] | None = None
                   ) -> DataFrame:
    """Rows whose key is absent from target (and whose parent exists), first per key."""
    r = first_per_key(rows, keys, order)
    r = r.join(target.select(*keys), keys, "left_anti")
    if parent is not None:
        r = r.join(parent.select(*(parent_keys or [])).distinct(), parent_keys or [], "left_semi")
    return r


def upsert(target: DataFrame, rows: DataFrame, key: str, update_cols: Iterable[str]
           ) -> DataFrame:
    """New table version: matched keys take the named columns from rows; new keys are added.

    rows must hold one row per key and every target column.
    """
    update_cols = list(update_cols)
    t = target.alias("t")
    r = rows.alias("r")
    j = t.join(r, F.col(f"t.{key}") == F.col(f"r.{key}"), "full_outer")
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"r.{c}")).alias(c))
        elif c in update_cols:
            cols.append(F.when(F.col(f"r.{key}").isNotNull(), F.col(f"r.{c}"))
                        .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col(f"t.{key}").isNotNull(), F.col(f"t.{c}"))
                        .otherwise(F.col(f"r.{c}")).alias(c))
    return j.select(*cols)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column],
                 as_of: Column | None = None) -> DataFrame:
    """Guarded update: matched rows take the assignments and, with as_of, a new updated_at."""
    changes = dict(assignments)
    if as_of is not None:
        changes["updated_at"] = as_of
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in changes.items()})


def resolve_keys(df: DataFrame, dim: DataFrame, natural_key: str, id_col: str,
                 dim_key: str | None = None, dim_id: str | None = None) -> DataFrame:
    """Swap a natural key (such as an airport code) for the dimension's surrogate id.

    A left equi-join replaces a correlated scalar lookup; an unknown key gives
    null, and a key held by several dimension rows takes the lowest id so the
    row count never changes.
    """
    dk, di = dim_key or natural_key, dim_id or id_col
    ids = dim.groupBy(F.col(dk).alias(natural_key)).agg(F.min(di).alias(id_col))
    return df.join(small(ids), natural_key, "left")
