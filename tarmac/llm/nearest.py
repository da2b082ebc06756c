"""Approximate nearest neighbours with a forest of hash prefixes.

A vector's hash string is the sequence of sides it takes of 64 random planes.
Each tree sorts the strings of its own planes. A query goes down every tree to
the vectors that share the longest prefix with it, then up in all trees at
once, a character at a time, until it has met enough candidates; those are
ranked by their exact distance.

Vectors are spread over shards with a forest each, so no index has to fit one
machine. Queries visit every shard in blocks, and their best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import ship

ship(__name__)

BITS = 64
SHARD_ROWS = 20_000
QUERY_BLOCK = 10_000


def _by_length(ids: list[int], vectors: list[list[float]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of the usable vectors, by dimension."""
    groups: dict[int, tuple[list, list]] = {}
    for i, v in zip(ids, vectors, strict=True):
        if v and i is not None and None not in v:
            own = groups.setdefault(len(v), ([], []))
            own[0].append(i)
            own[1].append(v)
    out = {}
    for length, (i, v) in groups.items():
        matrix = np.array(v, dtype=np.float64)
        usable = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        if usable.any():
            out[length] = np.array(i, dtype=np.int64)[usable], matrix[usable]
    return out


def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)


def forest_candidates(rows: np.ndarray, queries: np.ndarray, trees: int, enough: int, seed: int = 7) -> Iterator[np.ndarray]:
    """Per query the row numbers that it meets in the forest of `rows`."""
    rng, centre = np.random.default_rng(seed), rows.mean(axis=0)
    free = np.array([(1 << (BITS - n)) - 1 for n in range(BITS + 1)], dtype=np.uint64)[:, None]  # bits below each prefix
    found, low, high = [], [], []
    for _ in range(trees):
        planes = rng.normal(size=(rows.shape[1], BITS))
        strings, own = _strings(rows - centre, planes), _strings(queries - centre, planes)
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        found.append(order)
        low.append(np.searchsorted(strings, own & ~free).astype(np.int32))
        high.append(np.searchsorted(strings, own | free, side="right").astype(np.int32))
    met = sum(b - a for a, b in zip(low, high, strict=True))  # by prefix length and query
    length = np.maximum(BITS - (met[::-1] >= enough).argmax(axis=0), 0) * (met[0] >= enough)
    for q, n in enumerate(length):
        yield np.unique(np.concatenate([o[a[n, q]:b[n, q]] for o, a, b in zip(found, low, high, strict=True)]))


def _search(block, k: int, trees: int, enough: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    vectors: list[list[float]] = []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        vectors += batch.column(1).to_pylist()
    rows = _by_length(ids, vectors)
    for length, (query_ids, queries) in block.value.items():
        if length not in rows:
            continue
        own_ids, own = rows[length]
        out: list[tuple[np.ndarray, ...]] = []
        for part in range(0, len(queries), 500):
            some = queries[part:part + 500]
            for q, (query, met) in enumerate(zip(some, forest_candidates(own, some, trees, enough), strict=True)):
                met = met[own_ids[met] != query_ids[part + q]]
                distance = np.sqrt(((own[met] - query) ** 2).sum(axis=1))
                if len(met) > k:
                    near = distance <= np.partition(distance, k - 1)[k - 1]
                    met, distance = met[near], distance[near]
                best = np.lexsort((own_ids[met], distance))
                best = best[np.sort(np.unique(own_ids[met][best], return_index=True)[1])][:k]
                out.append((np.full(len(best), query_ids[part + q]), own_ids[met][best], distance[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 48, enough: int = 10_000) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` nearest rows found, by Euclidean distance.

    Both tables hold an id and an array of numbers as their first two columns.
    Ties go to the smaller id; a row is never its own neighbour; rows that
    repeat an id count once. Vectors that are null, empty, zero, or hold a null
    or non-finite number take no part, nor do vectors of other dimensions than
    the query's. `enough` is the number of rows, repeats among trees included,
    that a query meets in a shard before it stops going up; a shard that holds
    fewer is compared as a whole.
    """
    spark, shape = vectors.sparkSession, "query_id long, vec_id long, score double"
    vectors, queries = (t.select(F.col(t.columns[0]).cast("long").alias("id"), t.columns[1]) for t in (vectors, queries))
    shards = vectors.repartition(max(1, -(-vectors.count() // SHARD_ROWS)), "id")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], shape)
    for n in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).distinct().toArrow()
        block = spark.sparkContext.broadcast(_by_length(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
        found = found.union(shards.mapInArrow(partial(_search, block, k, trees, enough), shape))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
