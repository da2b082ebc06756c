"""Near-duplicate documents by SimHash, without missing a pair within the radius.

Each text gets a 64-bit fingerprint that changes little when the text does. To
find fingerprints that differ in few bits, structured masks hide different bits
of them. Every bit position has a code of radius + 1 bits, and the mask of a
number v shows the positions whose code has an odd number of bits in common with
v. For any `radius` positions there is a v that has an even number in common
with each of their codes, so its mask hides them all: two fingerprints within
the radius are equal under at least one mask and meet in its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shared import broadcast_if, light_batches, settled, ship
from tarmac.llm.words import byte_table

ship(__name__)

BITS, WIDTH, SEED = 64, 3, 42  # bits of a fingerprint, words of a shingle, seed of its hash
RADIUS = 3                     # most bits in which linked fingerprints differ
CROWDED = 4_096                # a larger bucket is split by a second set of masks
FEW = 16                       # buckets up to this size are searched together
AT_ONCE = 1 << 16              # shingles hashed at once

INSIDE = byte_table(b" \t\n\v\f\r")
PLAIN = np.where(INSIDE, np.arange(256), 32).astype(np.uint8)
PLAIN[65:91] += 32


def fingerprint(text: str | None, width: int = WIDTH) -> int:
    """Bits set in over half of the hashes of a text's shingles, repeats included; 0 without a word.

    Words are what stands between ASCII white space, A-Z in lower case. A text
    with fewer words than a shingle is one shingle.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    keep = INSIDE[data]
    keep[1:] |= keep[:-1].copy()  # each word and one separator after it
    words = PLAIN[data[keep]]
    words = words[int(len(words) > 0 and words[0] == 32):]
    ends = np.flatnonzero(words == 32)
    if len(words) and words[-1] != 32:
        ends = np.append(ends, len(words))
    if not len(ends):
        return 0
    starts, ends = np.concatenate(([0], ends[:-1] + 1)), ends[min(width, len(ends)) - 1:]
    joined, ones = words.tobytes(), np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(ends), AT_ONCE):
        spans = zip(starts[k:k + AT_ONCE].tolist(), ends[k:k + AT_ONCE].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def covering_masks(step: int = 1, turn: int = 0, bits: int = BITS, radius: int = RADIUS) -> list[int]:
    """Masks of which at least one hides any `radius` positions.

    Positions get codes in steps of `step`, moved on by `turn` after each round
    of codes, so that sets of masks dealt differently hide few positions together.
    """
    codes = (1 << (radius + 1)) - 1
    dealt = [1 + (p % codes * step + p // codes * turn) % codes for p in range(bits)]
    return [sum(1 << p for p, c in enumerate(dealt) if (c & v).bit_count() % 2) for v in range(1, codes + 1)]


def _fingerprints(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])


def _near_runs(bits: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """Whether each run may hold two near fingerprints; runs longer than FEW are taken to."""
    sizes = ends - starts
    run, found = np.repeat(np.arange(len(sizes)), sizes), sizes > FEW
    for k in range(1, min(FEW, len(bits))):
        near = (run[k:] == run[:-k]) & (np.bitwise_count(bits[k:] ^ bits[:-k]) <= radius)
        found[run[k:][near]] = True
    return found


def _forest(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints chained by near ones: one for each but the first of a chain."""
    lead = np.arange(len(bits))
    for i in range(1, len(bits)):
        near = np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= radius)
        joined = np.unique(lead[near])
        if len(joined):
            lead[i] = joined[0]
            if len(joined) > 1:
                lead[:i][np.isin(lead[:i], joined[1:])] = joined[0]
    hung = lead != np.arange(len(bits))
    return bits[hung], bits[lead[hung]]


def _links(radius: int, most: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) joining the near fingerprints of each bucket of rows (bucket, bits) sorted by bucket.

    A fingerprint of a bucket with more than `most` rows comes back as
    (a, null, bucket) instead, so no large bucket is held.
    """
    bucket, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
    crowded = None
    while True:
        batch = next(batches, None)
        if batch is not None:
            bucket = np.concatenate([bucket, np.asarray(batch.column(0))])
            bits = np.concatenate([bits, np.asarray(batch.column(1))])
        if not len(bucket):
            if batch is None:
                return
            continue
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        ends = np.append(starts[1:], len(bucket))
        large = np.zeros(len(starts), bool) if most is None else (ends - starts > most) | (bucket[starts] == crowded)
        crowded = bucket[-1] if large[-1] else None
        whole = len(starts) - int(batch is not None and not large[-1])  # the last bucket may go on
        rest = starts[whole] if whole < len(starts) else len(bucket)
        out = np.repeat(large[:whole], (ends - starts)[:whole])
        left = [(bits[:rest][out], None, bucket[:rest][out])]
        starts, ends = starts[:whole][~large[:whole]], ends[:whole][~large[:whole]]
        few = np.concatenate([bits[a:b] for a, b in zip(starts, ends, strict=True)]) if large[:whole].any() else bits[:rest]
        near = _near_runs(few.view(np.uint64), np.cumsum(ends - starts) - (ends - starts), np.cumsum(ends - starts), radius)
        left += [(*_forest(bits[a:b].view(np.uint64), radius), None) for a, b in zip(starts[near], ends[near], strict=True)]
        for a, b, c in left:
            if len(a):
                none = pa.nulls(len(a), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), none if b is None else pa.array(b.view(np.int64)),
                                                  none if c is None else pa.array(c)], ["a", "b", "bucket"])
        bucket, bits = bucket[rest:], bits[rest:]
        if batch is None:
            return


def near_fingerprints(distinct: DataFrame, radius: int = RADIUS, most: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all fingerprints (`bits`, each once) chained by at most `radius` differing bits.

    A bucket that holds more than `most` fingerprints is dealt again by masks
    over other positions, which find the same pairs. What two masks both hide is
    so little that the buckets left have a fixed largest size.
    """
    def met(rows: DataFrame, limit: int | None, *dealt: int) -> DataFrame:
        masks = covering_masks(*dealt, radius=radius)
        keys = F.array(*(F.xxhash64("bucket", F.lit(n), F.col("bits").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for n, m in enumerate(masks)))
        return (rows.select(F.explode(keys).alias("bucket"), "bits").repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(partial(_links, radius, limit), "a long, b long, bucket long"))

    links = settled(met(distinct.select(F.lit(0).cast("long").alias("bucket"), "bits"), most), "near-fingerprints")
    crowded = links.where("b IS NULL").select("bucket", F.col("a").alias("bits"))
    found = links.where("b IS NOT NULL").select("a", "b")
    return found if crowded.isEmpty() else found.union(met(crowded, None, 5, 6).select("a", "b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most `radius`
    bits; component_id is the smallest id that links lead to, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Rows that repeat an id each get a result; rows without an id join
    groups but never name one, so alone they have a null component_id. Other
    columns are not read.
    """
    docs = light_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    rows = settled(docs.mapInArrow(partial(_fingerprints, width), "id long, bits long"), "fingerprints")
    distinct = settled(rows.groupBy("bits").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct-fingerprints")
    chains = connected_components(near_fingerprints(distinct.select("bits"), radius)).withColumnRenamed("node", "bits")
    placed = settled(distinct.join(chains, "bits", "left").where("n > 1 OR component IS NOT NULL")
                     .select("bits", "id", F.coalesce("component", "bits").alias("component")), "placed-fingerprints")
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = settled(placed.join(lowest, "component").select("bits", "component_id"), "fingerprint-groups")
    return (rows.join(broadcast_if(groups, groups.count(), 32), "bits", "left")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"),
                    F.coalesce("component_id", "id").alias("component_id")))
