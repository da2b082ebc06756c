"""Near-duplicate documents: an exact set-similarity join on word shingles.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least `threshold`. The join filters candidates with adaptive multi-match
prefixes: shingles are ordered from rare to frequent, only each set's first
ones are compared, and a document whose prefix holds frequent shingles takes a
longer prefix and asks for correspondingly more shared ones before its pair is
verified on the full sets.

Large groups of copies are never expanded into pairs. Equal sets are one node
from the start. For each shingle, nodes are first paired with one leader, the
node whose set meets the shingle earliest and so differs least from the rest;
after linked nodes are merged, only pairs that still lie in different
components are compared, so no link that could join two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shared import broadcast_if, light_batches, settled, ship
from tarmac.llm.words import byte_table, shingle_sets

ship(__name__)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
COUNTED_TOGETHER = 2_000_000  # shingles that a task sorts at once to find repeated ones
ORDERED_SHINGLES = 1_000_000  # frequent shingles told apart in the order; 12 MB for each worker
MOST_MATCHES = 4              # longest extension of a prefix
GROUP_ROWS = 20_000           # sets compared with one set by one task
BUNDLE = 500                  # groups that one row sends its set to
VERIFYING = 20                # cost of verifying a candidate, in postings read
SENT_TOGETHER = 100_000       # shingles in a batch that Python returns


def _node(s: np.ndarray) -> int:
    return int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profiles(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and node; besides, shingles that several of a task's documents share."""
    table, held, waiting = byte_table(WHITE_SPACE), [], 0

    def repeated() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        values, counts = values[counts > 1], counts[counts > 1]
        none = pa.nulls(len(values), pa.int64())
        return pa.RecordBatch.from_arrays([none, pa.array(counts), none, pa.array(values.view(np.int64)), none],
                                          ["doc_id", "size", "node", "shingle", "key"])

    for batch in batches:
        sizes, nodes = [], []
        for _, s in shingle_sets(batch.column(1), table, width):
            sizes.append(len(s))
            nodes.append(_node(s) if len(s) else None)
            held.append(s)
            waiting += len(s)
            if waiting >= COUNTED_TOGETHER:
                yield repeated()
                held, waiting = [], 0
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                          pa.nulls(len(sizes), pa.int64()), batch.column(2)], ["doc_id", "size", "node", "shingle", "key"])
    if held:
        yield repeated()


def _postings(width: int, threshold: Fraction, frequent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, node, size, pos, matches) for the prefix of every set.

    `matches` is the number of shared prefix shingles that the document asks
    for, and each one more lengthens its prefix by a shingle. It is the one
    with the least estimated cost: postings read for the prefix, plus the
    candidates that would remain to be verified.
    """
    table, (shingles, counts), seen = byte_table(WHITE_SPACE), frequent.value, set()
    out: list[tuple[np.ndarray, int, int, int]] = []
    waiting = 0

    def prefixes() -> pa.RecordBatch:
        lengths = [len(o[0]) for o in out]
        column = lambda k: np.repeat(np.array([o[k] for o in out], dtype=np.int64), lengths)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([o[0] for o in out]).view(np.int64)), pa.array(column(1)), pa.array(column(2)),
             pa.array(np.concatenate([np.arange(n) for n in lengths])), pa.array(column(3))],
            ["shingle", "node", "size", "pos", "matches"])

    for batch in batches:
        for _, s in shingle_sets(batch.column(0), table, width):
            if not len(s) or (node := _node(s)) in seen:
                continue
            if len(seen) < 1_000_000:
                seen.add(node)  # a task sends each set once: copies are combined before the shuffle
            at = np.searchsorted(shingles, s)
            at[at == len(shingles)] = 0
            f = np.where(shingles[at] == s, counts[at], 1) if len(shingles) else np.ones(len(s), np.int64)
            base = len(s) - -(-len(s) * threshold.numerator // threshold.denominator) + 1
            longest = min(len(s), base + MOST_MATCHES - 1)
            order = np.argsort(f, kind="stable")[:longest]  # s is sorted, so ties go by shingle
            others = np.cumsum(f[order] - 1)
            matches = 1
            if others[-1]:
                costs = [others[min(longest, base + m - 1) - 1] * (1 + VERIFYING / m) + m
                         for m in range(1, longest - base + 2)]
                matches = 1 + int(np.argmin(costs))
            prefix = order[:base + matches - 1]
            out.append((s[prefix], node, len(s), matches))
            waiting += len(prefix)
            if waiting >= SENT_TOGETHER:
                yield prefixes()
                out, waiting = [], 0
    if out:
        yield prefixes()


def _led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep shingles held by several nodes and give each row the shingle's first node as leader.

    Rows come ordered by shingle, so only the current leader is carried from
    batch to batch and a group of any size streams through.
    """
    names, lead, sent = ["shingle", "node", "size", "pos", "matches"], np.zeros((5, 0), np.int64), True
    for batch in batches:
        rows = np.concatenate([lead, np.stack([np.asarray(batch.column(n)) for n in names])], axis=1)
        if not rows.shape[1]:
            continue
        new = np.concatenate(([True], rows[0, 1:] != rows[0, :-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        copy = np.concatenate(([False], rows[1, 1:] == rows[1, :-1])) & ~new
        follows = ~new & ~copy & (rows[1] != rows[1, first])
        leads = np.unique(first[follows])
        keep = follows.copy()
        keep[leads] = True
        if lead.shape[1] and sent:
            keep[0] = False
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate([rows, rows[1:4, first]])[:, keep]],
                                         [*names, "leader", "leader_size", "leader_pos"])
        at = first[-1]
        sent = (at == 0 and bool(lead.shape[1]) and sent) or at in leads
        lead = rows[:, at:at + 1]


def _sets(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each wanted set once for every group it is compared in."""
    table, seen = byte_table(WHITE_SPACE), set()
    for batch in batches:
        for (_, s), groups in zip(shingle_sets(batch.column(0), table, width), batch.column(1).to_pylist(), strict=True):
            first = tuple(groups[0].values())
            if len(s) and _node(s) == groups[0]["node"] and first not in seen:  # another text may share the key, or a copy
                seen.add(first)
                step = max(1, SENT_TOGETHER // len(s))
                for some in (groups[k:k + step] for k in range(0, len(groups), step)):
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([g[c] for g in some], pa.int64()) for c in ("head", "part", "node")),
                         pa.array([s.tobytes()] * len(some), pa.binary())], ["head", "part", "node", "shingles"])


def _verified(threshold: Fraction, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between a group's head, which comes first, and each set that follows."""
    head, own = None, None
    for batch in batches:
        links = []
        for key, node, raw in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
            s = np.frombuffer(raw.as_buffer(), dtype=np.uint64)
            if key == node:
                head, own = node, s.copy()
            elif head == key:
                at = np.searchsorted(own, s)
                at[at == len(own)] = 0
                both = int((own[at] == s).sum())
                if both * threshold.denominator >= (len(s) + len(own) - both) * threshold.numerator:
                    links.append(node)
                    links.append(head)
        yield pa.RecordBatch.from_arrays([pa.array(links[0::2], pa.int64()), pa.array(links[1::2], pa.int64())], ["a", "b"])


def _fits(size_a: str, pos_a: str, size_b: str, pos_b: str, t: Fraction) -> Column:
    """Sizes, and positions of the first common shingle, leave room for enough common ones."""
    rest = F.least(F.col(size_a) - F.col(pos_a), F.col(size_b) - F.col(pos_b))
    p, q = t.numerator, t.denominator
    return ((F.least(size_a, size_b) * q >= F.greatest(size_a, size_b) * p)
            & (rest * (p + q) >= (F.col(size_a) + F.col(size_b)) * p))


def _links(rows: DataFrame, shown: DataFrame, pairs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Those of the candidate pairs (node, head) that are similar enough, as (a, b).

    Each set travels once to each group it is compared in. Groups are split
    into parts of GROUP_ROWS sets, each with its own copy of the head's set,
    and a set wanted by many groups is made in bundles of BUNDLE of them.
    """
    parts = pairs.groupBy("head").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    members = pairs.join(parts, "head").select("head", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"), "node")
    heads = parts.select("head", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                         F.col("head").alias("node"))
    places = members.union(heads)
    bundles = places.groupBy("node").agg(F.ceil(F.count("*") / BUNDLE).alias("bundles"))
    wanted = settled(places.join(bundles, "node")
                     .groupBy("node", F.pmod(F.xxhash64("head", "part"), F.col("bundles")).alias("bundle"))
                     .agg(F.collect_list(F.struct("head", "part", "node")).alias("groups"))
                     .join(shown, "node").select("key", "groups"), "wanted-sets")
    asked = wanted.agg(F.coalesce(F.sum(F.size("groups")), F.lit(0))).first()[0]
    return (rows.join(broadcast_if(wanted, asked, 64), "key").select("text", "groups")
            .mapInArrow(partial(_sets, width), "head long, part long, node long, shingles binary")
            .repartition("head", "part")
            .sortWithinPartitions("head", "part", F.col("head") != F.col("node"))
            .mapInArrow(partial(_verified, threshold), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    component_id is the smallest id reachable over links, the document's own
    included. Words are separated by white space, A-Z and a-z are equal. A
    shorter text is one shingle; a text without words, or null, links with
    nothing. Rows with equal ids and texts stay separate rows with the same
    result; a row without an id keeps a null id and names the group it joins,
    if any. Other columns are ignored.

    Shingles and sets are compared by 64-bit hashes.
    """
    rows = light_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))  # fetches texts without an id too
    found = settled(rows.mapInArrow(partial(_profiles, width), "doc_id long, size long, node long, shingle long, key long"), "shingle-sets")
    profiles = found.where("shingle IS NULL").drop("shingle")
    frequent = (found.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("size").alias("n"))
                .orderBy(F.desc("n"), "shingle").limit(ORDERED_SHINGLES).toArrow())
    shingles = np.asarray(frequent.column("shingle")).view(np.uint64)
    order = np.argsort(shingles)
    shared = docs.sparkSession.sparkContext.broadcast((shingles[order], np.asarray(frequent.column("n"))[order]))

    # copies of a set are one node; the document with the smallest id shows its text
    shown = (profiles.where("node IS NOT NULL").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.coalesce(F.min("doc_id"), F.min("key")).alias("key")))
    postings = settled(
        rows.select("text").mapInArrow(partial(_postings, width, threshold, shared),
                                       "shingle long, node long, size long, pos long, matches long")
        .repartition("shingle").sortWithinPartitions("shingle", "pos", "node")
        .mapInArrow(_led, "shingle long, node long, size long, pos long, matches long, leader long, leader_size long, leader_pos long"),
        "shared-shingles")

    led = (postings.where("node <> leader")
           .where(_fits("size", "pos", "leader_size", "leader_pos", threshold))
           .select("node", F.col("leader").alias("head")).distinct())
    links = settled(_links(rows, shown, led, width, threshold), "led-links")
    merged = settled(connected_components(links), "led-components")

    # shingles whose holders still lie in several components: compare across them only
    placed = (postings.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .select("shingle", "node", "size", "pos", "matches", "component", "leader"))
    mixed = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.max(F.when(F.col("node") == F.col("leader"), F.col("component"))).alias("main"))
             .where("low <> high").select("shingle", "main"))
    placed = settled(placed.drop("leader").join(mixed, "shingle"), "placed-shingles")
    a = placed.where("component <> main")
    b = placed.drop("main").toDF("shingle", *(f"{c}_b" for c in ("node", "size", "pos", "matches", "component")))
    pairs = (a.join(b, "shingle").where("component <> component_b AND (component_b = main OR node < node_b)")
             .where(_fits("size", "pos", "size_b", "pos_b", threshold))
             .select(F.least("node", "node_b").alias("node"), F.greatest("node", "node_b").alias("head"),
                     F.least("matches", "matches_b").alias("asked")).distinct())
    prefixes = placed.groupBy("node").agg(F.collect_set("shingle").alias("prefix"))
    both = (pairs.join(prefixes, "node").join(prefixes.toDF("head", "other"), "head")
            .where(F.size(F.array_intersect("prefix", "other")) >= F.col("asked")).select("node", "head"))
    final = connected_components(links.union(_links(rows, shown, settled(both, "late-pairs"), width, threshold)))

    placed = shown.join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = settled(placed.join(smallest, "component").select("node", "component_id"), "document-groups")
    return (profiles.join(groups, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
