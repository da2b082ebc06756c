"""Small helpers shared by operators: size-checked broadcast, settled tables, single evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import scratch_path

# Largest estimated size, in bytes, of a side that is hinted for broadcast.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan, read from statistics without running a job."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is estimated below the limit.

    Dimension tables (carriers, airports, aircraft, staff) keep a fixed size
    however far the facts grow; anything else falls back to a shuffle join,
    which AQE may still turn into a broadcast when the runtime size is small.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs the current stage only, and
    keeps work that several later steps need from running again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def evaluate_once(df: DataFrame, exprs: dict, per_step: int = 4) -> DataFrame:
    """Add expensive columns that are computed exactly once per row.

    Filters on columns derived from these (such as `valid`) would otherwise be
    pushed below the projection with the expressions inlined, re-parsing each
    request body several times. Producing the columns from one-row inline()
    generators keeps them in place: predicates on generated columns are not
    pushed through a generator. The columns are spread over several small
    generators so each generated method stays within the code-size limits of
    whole-stage code generation.
    """
    items = list(exprs.items())
    for i in range(0, len(items), per_step):
        step = items[i:i + per_step]
        df = df.select("*", F.inline(F.array(F.struct(*[e.alias(k) for k, e in step]))))
    return df
