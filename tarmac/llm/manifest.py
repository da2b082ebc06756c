"""Merkle manifest of a table: a digest of every row, of each part and of the whole, with proofs.

Rows are leaves, in order within their part. Every FANOUT neighbouring nodes get
a common parent until one is left, and the parts' top nodes are joined in the
same way. Whoever knows the root can check a single row with the digests beside
its path. The levels are stored as rows that name their parent, and a recursive
query climbs from every leaf to the root.

A node's number tells its first leaf and its level, so parents are found by
arithmetic. Nodes above the parts have negative numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import broadcast_if, settled
from tarmac.operators.merge import number_within

FANOUT, LEVELS = 8, 64    # nodes under one parent, and more levels than any tree has
NODE_BYTES = 320          # about what a stored node takes in memory
BROADCAST = 16 << 20      # most bytes of nodes sent to every executor
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# `start` holds the leaves under one parent together, as they share their way up.
# Each step finds the node above, folds every leaf's own digest with those to the
# left and right of the path, and appends these.
CLIMB = """
WITH RECURSIVE climb(run, parent, place, folded, siblings) AS (
  SELECT run, parent, place, folded, siblings FROM {start}
  UNION ALL
  SELECT run, parent, place, transform(folded, f -> unhex(sha2(lower(hex(concat(before, f, after))), 256))),
         concat(siblings, before, after)
  FROM (SELECT %s c.run, n.parent, n.place, c.folded, c.siblings,
               substring(n.children, 1, 32 * c.place) AS before,
               substring(n.children, 32 * c.place + 33) AS after
        FROM climb c JOIN {nodes} n ON c.parent = n.node)
)
SELECT * FROM climb WHERE %s
"""


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes; a null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def _joined(run: str | Column) -> Column:
    """The digests of a run of nodes, one after the other."""
    return F.aggregate(run, F.lit(b""), lambda a, x: F.concat(a, x["digest"]))


def _hashed(children: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def _parents(nodes: DataFrame, largest: int, width: int = 1) -> list[DataFrame]:
    """The levels above `nodes` (part, start, size, rank, digest) of `width` leaves, each part's up to its top node."""
    levels = []
    while width < largest:
        run = (F.col("rank") - F.col("rank") % (width * FANOUT)).alias("rank")
        nodes = (nodes.where(F.col("size") > width).groupBy("part", "start", "size", run)
                 .agg(_joined(F.sort_array(F.collect_list(F.struct("rank", "digest")))).alias("children"))
                 .withColumn("digest", _hashed(F.col("children"))))
        nodes = settled(nodes, "manifest-level")
        levels.append(nodes)
        width *= FANOUT
    return levels


def _placed(nodes: DataFrame, level: int, above: bool, parts: int) -> DataFrame:
    """`nodes` of one level with their own number and their parent's, and their place under it."""
    width, sign = FANOUT ** level, -1 if above else 1
    number = lambda rank, at: sign * ((F.col("start") + rank) * LEVELS + at)
    rank, inner = F.col("rank"), F.col("size") > width
    part_parent = F.lit(None).cast("long") if above or parts == 1 else -((F.col("part") - F.col("part") % FANOUT) * LEVELS + 1)
    return nodes.withColumns({
        "node": number(rank, level),
        "parent": F.when(inner, number(rank - rank % (width * FANOUT), level + 1)).otherwise(part_parent),
        "place": F.when(inner, F.floor(rank / width) % FANOUT).otherwise(F.lit(0) if above else F.col("part") % FANOUT).cast("int")})


def _climb(start: DataFrame, nodes: DataFrame, hint: str, arrived: str) -> DataFrame:
    """The rows of `start` after their way up through `nodes`."""
    spark = start.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return settled(spark.sql(CLIMB % (hint, arrived), start=start, nodes=nodes), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def prove_rows(rows: DataFrame, id_col: str, part_col: str, digest: Column, claimed: Column | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof, folded_root, verified) of every row of `rows`.

    `digest` is the hex digest of a row and `claimed` that of the copy to be
    checked, the same by default. `proof` holds the digests beside the row's
    path, 32 bytes each, from the bottom up and left to right. `folded_root` is
    the root as the copy and the proof give it, and `verified` tells whether it
    is the true one.

    Rows are ordered by id within their part, rows without an id first and
    those that repeat one by their digest. Parts are in the order of their
    bytes, led by the rows without a part. A table without rows gives none.
    """
    wanted = rows.select(F.col(id_col).cast("long").alias("id"), F.col(part_col).cast("string").alias("name"), F.unhex(digest).alias("digest"),
                         F.unhex(digest if claimed is None else claimed).alias("folded"))
    leaves = number_within(settled(wanted, "manifest-digests"), [], ["name", "id", "digest", "folded"], "leaf")
    leaves = settled(leaves.withColumn("leaf", F.col("leaf") - 1), "manifest-leaves")
    parts = number_within(leaves.groupBy("name").agg(F.min("leaf").alias("start"), F.count("*").alias("size")), [], ["name"], "part")
    parts = settled(parts.withColumn("part", F.col("part") - 1), "manifest-parts")
    count, largest = parts.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    named = broadcast_if(parts.withColumnRenamed("name", "_name"), count)
    leaves = leaves.join(named, F.col("name").eqNullSafe(F.col("_name"))).withColumn("rank", F.col("leaf") - F.col("start"))

    first = F.col("rank") - F.col("rank") % FANOUT
    runs = (leaves.groupBy("part", "start", "size", first.alias("rank"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "digest", "folded"))).alias("run")).withColumn("children", _joined("run")))
    runs = settled(runs, "manifest-runs")

    # a part of one row is that row; all others have parents
    alone = runs.where("size = 1").withColumn("digest", F.col("children"))
    lowest = runs.where("size > 1").withColumn("digest", _hashed(F.col("children")))
    levels = [alone, lowest, *_parents(lowest.select("part", "start", "size", "rank", "digest"), largest, FANOUT)]
    tops = [nodes.where((F.col("size") <= FANOUT ** level) & (F.col("size") > FANOUT ** level // FANOUT)).select("part", "digest")
            for level, nodes in enumerate(levels)]
    tops = settled(reduce(DataFrame.union, tops), "manifest-part-tops")
    zero = F.lit(0).cast("long")
    above = [tops.select(zero.alias("part"), zero.alias("start"), F.lit(count).cast("long").alias("size"), F.col("part").alias("rank"), "digest")]
    above += _parents(above[0], count)
    root = above[-1].select(F.lower(F.hex("digest"))).first()
    root = F.lit(root[0] if root else None)

    before, after = (lambda i: F.substring("children", F.lit(1), 32 * i)), (lambda i: F.substring("children", 32 * i + 33, F.lit(32 * FANOUT)))
    once = F.transform("run", lambda x, i: F.when(F.col("size") == 1, x["folded"]).otherwise(_hashed(F.concat(before(i), x["folded"], after(i)))))
    start = reduce(DataFrame.union, [_placed(nodes, level, False, count).select(
        (F.col("start") + F.col("rank")).alias("run"), "parent", "place", once.alias("folded"), F.lit(b"").alias("siblings"))
        for level, nodes in enumerate(levels[:2])])
    stored = [_placed(nodes, level, False, count) for level, nodes in enumerate(levels) if level > 1]
    stored_above = [_placed(nodes, level, True, count) for level, nodes in enumerate(above) if level]
    stored, stored_above = ([n.select("node", "parent", "place", "children") for n in some] for some in (stored, stored_above))
    # the upper levels, whose nodes lie on the way of very many leaves, are small enough to broadcast
    sizes = [nodes.count() for nodes in stored]
    low = next(k for k in range(len(sizes) + 1) if sum(sizes[k:]) * NODE_BYTES <= BROADCAST)
    if low:
        start = _climb(start, reduce(DataFrame.union, stored[:low]), "", f"parent IS NULL OR parent < 0 OR parent % {LEVELS} > {low + 1}")
    if stored[low:] or stored_above:
        hint = "/*+ BROADCAST(n) */" if count * NODE_BYTES <= BROADCAST else ""
        start = _climb(start, reduce(DataFrame.union, [*stored[low:], *stored_above]), hint, "parent IS NULL")

    climbed = start.select(F.col("run").alias("at"), F.col("folded").alias("ends"), "siblings")
    rows = (runs.join(climbed, F.col("start") + F.col("rank") == F.col("at")).join(broadcast_if(tops.withColumnRenamed("digest", "subroot"), count), "part")
            .select("children", "ends", "siblings", "subroot", F.posexplode("run").alias("i", "row")))
    hexed = lambda c: F.lower(F.hex(c))
    folded = hexed(F.get("ends", F.col("i")))
    return rows.select(F.col("row.id").alias("id"), hexed("row.digest").alias("leaf"), hexed("subroot").alias("subroot"), root.alias("root"),
                       F.concat(before(F.col("i")), after(F.col("i")), "siblings").alias("proof"), folded.alias("folded_root"), (folded == root).alias("verified"))
