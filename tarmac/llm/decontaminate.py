"""Find benchmark passages in documents with an Aho-Corasick automaton.

Every run of `window` neighbouring words of a question or answer is a pattern
(a shorter item is one pattern). All patterns sit in one automaton, so each
document is scanned once, whatever the number of items. Texts are normalised
first: A-Z in lower case, words of digits, letters and non-ASCII characters,
one space between them. Hits are mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import ship
from tarmac.llm.words import byte_table, find_words

ship(__name__)

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_SPACED = bytes(32 if b in SEPARATORS else b for b in range(256)).lower()

# Item text that one automaton may hold. Larger benchmarks take several
# automata, each with a scan of its own, so a worker's memory stays bounded.
AUTOMATON_BYTES = 16 << 20

SPAN = "struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>"


def normalise(text: bytes) -> tuple[str, int]:
    """Words between single spaces, with a space at both ends, and their number."""
    words = text.translate(_SPACED).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1"), len(words)


def windows(text: bytes, width: int) -> list[str]:
    """Patterns of an item: each run of `width` words, or all of a shorter item."""
    words = normalise(text)[0].split(" ")[1:-1]
    words = [w for w in words if w]
    return [f" {' '.join(words[i:i + width])} " for i in range(max(1, len(words) - width + 1))] if words else []


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _located(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges with their code-point offsets in the original text."""
    data = np.frombuffer(text, dtype=np.uint8)
    start, end, _ = find_words(data, np.array([0, len(data)]), byte_table(SEPARATORS))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"first_word": a, "end_word": b, "start": int(points[start[a]]), "end": int(points[end[b - 1]])}
            for a, b in ranges]


def _scan(items: list[tuple[str | None, bytes]], width: int, text_col: str,
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton, owners = ahocorasick.Automaton(), {}
    for item, text in items:
        for pattern in windows(text, width):
            owners.setdefault(pattern, set()).add(item)
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, ids))
    automaton.make_automaton()
    for batch in batches:
        counts, hits, found = [], [], []
        texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary()).to_pylist()
        for text, spans, ids in zip(texts, batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True):
            line, n = normalise(text or b"")
            matches = list(automaton.iter(line)) if owners and n else []
            counts.append(n)
            if matches:
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                ends = np.searchsorted(spaces, [at for at, _ in matches])
                ranges = [(int(e) - n, int(e)) for e, (_, (n, _)) in zip(ends, matches, strict=True)]
                spans = _located(text, _merge([(s["first_word"], s["end_word"]) for s in spans] + ranges))
                ids = sorted(set(ids).union(*(x for _, (_, x) in matches)) - {None})
            hits.append(spans)
            found.append(ids)
        for name, values in (("n_words", counts), ("hits", hits), ("items", found)):
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, name, pa.array(values, type=batch.schema.field(at).type))
        yield batch


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10) -> DataFrame:
    """`docs` with n_words, hits (merged word ranges with their offsets) and items (ids found).

    A null or empty text has no words and no hits; items without words match
    nothing; an item without an id marks words but is not listed; repeated
    items count once. Columns of `docs` called n_words, hits or items are
    replaced. Item texts reach the workers in portions of AUTOMATON_BYTES.
    """
    rows = items.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text")).distinct()
    parts = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_BYTES
    docs = (docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("hits", F.array().cast(f"array<{SPAN}>"))
            .withColumn("items", F.array().cast("array<string>")))
    for part in range(parts):
        own = rows if parts == 1 else rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        chosen = [(r.item, bytes(r.text)) for r in own.collect()]
        docs = docs.mapInArrow(partial(_scan, chosen, window, text_col), docs.schema)
    return docs
