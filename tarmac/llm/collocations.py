"""Phrases whose words belong together, mined from counted suffixes.

A suffix is what follows from one word to the end of its piece of text, cut to
the longest phrase looked for. All suffixes with the same beginning form a
subtree: a phrase occurs as often as there are suffixes that begin with it. The
suffixes are dealt to tasks by their first word, so each task builds whole
subtrees that fit a memory budget, independent of the others, and reads the
counts from the totals of their leaves. A word with more suffixes than the
budget is cut further: its suffixes are dealt by all their words, and its pairs
are counted beforehand. Suffixes stop before a word too rare for any phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import broadcast_if, light_batches, settled, ship
from tarmac.llm.words import byte_table, find_words, hash_words, mix, slices

ship(__name__)

BREAKS = b".,;:!?\n\v\f\r"     # phrases never reach across these
INSIDE = byte_table(b" \t" + BREAKS)
BREAK = ~byte_table(BREAKS)
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
BUDGET = 1 << 18               # suffixes of the subtrees that a task builds, on average
TEXT = 4 << 20                 # bytes of text whose phrases are counted together
ROWS = 1 << 15                 # most phrases that are passed on at once
SLOTS = 26                     # bits of a word's hash that tell whether it may be common
UNKNOWN = "und"
SCORE = "1000000 * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) DIV (CAST({l} AS DECIMAL(15)) * CAST({r} AS DECIMAL(15)))"


def _common(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each word may be common: its slot holds a common one."""
    slot = hashes & np.uint64((1 << SLOTS) - 1)
    return (slots[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _spelt(width: int, large: np.ndarray, words: pa.Array, hashes: np.ndarray, langs: pa.Array,
           pairs: np.ndarray | None, key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """The rows of `_phrases` for phrases given by the numbers of their language and words in one stretch of text."""
    many, tail = len(words), pa.nulls(len(key), pa.string())
    if width == 3:
        third, key = key % (many + 1), pairs[key // (many + 1)]
        tail = words.take(pa.array(third - 1, mask=third == 0))
    if width > 1:
        second, key = key % many, key // many
    head, branch = words.take(pa.array(key % many)), hashes[key % many]
    if width > 1:
        head = pc.binary_join_element_wise(head, words.take(pa.array(second)), " ")
    if width == 3:
        whole = mix(mix(branch + np.uint64(1)) + hashes[second]) + np.where(third > 0, hashes[third - 1], np.uint64(0))
        apart = np.isin(branch, large)
        branch = np.where(apart, ~(mix(whole) >> np.uint64(1)), branch >> np.uint64(1))
    rows = pa.RecordBatch.from_arrays([pa.array(branch.view(np.int64)), langs.take(pa.array(key // many)), head, tail, pa.array(n.astype(np.int64))],
                                      ["branch", "lang", "head", "tail", "n"])
    # pairs of large words are counted by themselves
    return rows if width < 3 else rows.filter(pa.array(~apart | (third > 0)))


def _phrases(width: int, large: np.ndarray, slots: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(branch, lang, head, tail, n): the distinct words, pairs or suffixes in each stretch of text.

    With `width` 1, head is a word. With 2, it is a pair that begins with a word
    of `large`. With 3, rows are suffixes of two or three words: head is their
    first two, and branch the number by which they are dealt, below zero for
    those of `large` words. Phrases with a word that `slots` rules out are left
    out or cut before it.
    """
    for batch in batches:
        for i, j, data, borders in slices(batch.column(1), TEXT):
            start, end, first = find_words(data, borders, INSIDE)
            if not len(start):
                continue
            row = np.repeat(np.arange(j - i, dtype=np.int32), np.diff(first))
            piece = np.searchsorted(np.flatnonzero(BREAK[data]), start).astype(np.int32) + row
            ends = np.zeros(len(start) + 1, np.int32)
            np.cumsum(end - start, out=ends[1:])
            del start, end
            words = pa.StringArray.from_buffers(len(row), pa.py_buffer(ends), pa.py_buffer(PLAIN[data[INSIDE[data]]])).dictionary_encode()
            del ends
            langs = batch.column(0).slice(i, j - i).dictionary_encode()
            word, spelt, many = np.asarray(words.indices), words.dictionary, len(words.dictionary)
            letters, places = np.frombuffer(spelt.buffers()[2], np.uint8), np.frombuffer(spelt.buffers()[1], np.int32)[:many + 1]
            hashes = hash_words(letters, places[:-1], places[1:])
            key = np.asarray(langs.indices).astype(np.int64)[row] * many + word
            del words, row
            pairs = None
            if width > 1:
                common = _common(hashes, slots)[word]
                has = (piece[1:] == piece[:-1]) & common[1:] & common[:-1]
                if width == 2:
                    has &= np.isin(hashes, large)[word[:-1]]
                at = np.flatnonzero(has)
                key = key[at] * many + word[at + 1]
                if width == 3:
                    after = np.minimum(at + 2, len(word) - 1)
                    third = np.where((at + 2 < len(word)) & (piece[after] == piece[at]) & common[after], word[after] + 1, 0)
                    del after, at, has, common, piece, word
                    pairs, key = np.unique(key, return_inverse=True)
                    key *= many + 1
                    key += third
                    del third
            key.sort()
            runs = np.flatnonzero(np.concatenate((np.ones(min(1, len(key)), bool), key[1:] != key[:-1])))
            n, key = np.diff(runs, append=len(key)), key[runs]
            del runs
            for k in range(0, len(key), ROWS):  # phrases are spelt out only as they are passed on
                yield _spelt(width, large, spelt, hashes, langs.dictionary, pairs, key[k:k + ROWS], n[k:k + ROWS])


def _totals(held: list[pa.RecordBatch]) -> pa.Table:
    """The leaves of all held suffixes, each once, with their number."""
    rows = pa.Table.from_batches(held)
    return rows.group_by(["apart", "lang", "head", "tail"], use_threads=False).aggregate([("n", "sum")]).rename_columns(rows.column_names)


def _subtrees(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, head, tail, n) of all pairs and phrases of three words found `least` times in this task's subtrees."""
    held, rows, room = [], 0, 2 * BUDGET
    for batch in batches:
        held.append(pa.RecordBatch.from_arrays([pc.less(batch.column(0), 0), *batch.columns[1:]], ["apart", *batch.schema.names[1:]]))
        rows += batch.num_rows
        if rows > room:  # the same suffixes come from many stretches of text
            held = _totals(held).to_batches()
            rows = sum(b.num_rows for b in held)
            room = max(room, 2 * rows)
    if not held:
        return
    leaves = _totals(held)
    pairs = leaves.filter(pc.invert(leaves["apart"])).group_by(["lang", "head"], use_threads=False).aggregate([("n", "sum")])
    pairs = pairs.rename_columns(["lang", "head", "n"]).append_column("tail", pa.nulls(len(pairs), pa.string()))
    for found in (pairs, leaves.filter(pc.is_valid(leaves["tail"]))):
        yield from found.filter(pc.greater_equal(found["n"], least)).select(["lang", "head", "tail", "n"]).to_batches()


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, n), and phrases (lang, head, tail, n) of two or three words found `least` times.

    Head holds a phrase's first two words and tail its third, null for a pair.
    A null text is empty, and a null language is `und`.
    """
    texts = light_batches(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")))
    shape = "branch long, lang string, head string, tail string, n long"

    def counted(width: int, large: np.ndarray, slots: np.ndarray) -> DataFrame:
        return texts.mapInArrow(partial(_phrases, width, large, slots), shape)

    none = np.zeros(0, np.uint64)
    words = settled(counted(1, none, none).groupBy("lang", F.col("head").alias("word")).agg(F.sum("n").alias("n"), F.first("branch").alias("branch")),
                    "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    budget = max(2 * BUDGET, total >> 14)  # so that few words are large
    large = words.groupBy("branch").agg(F.sum("n").alias("n")).where(F.col("n") > budget)
    large = np.array([r.branch for r in large.collect()], dtype=np.int64).view(np.uint64)
    # a table of fixed size; words that share a slot with a common one only cost time
    slot = F.col("branch").bitwiseAND((1 << SLOTS) - 1)
    filled = (words.where(F.col("n") >= least).groupBy(F.shiftright(slot, 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(branch & 63 AS INT))")).alias("bits")).toArrow())
    slots = np.zeros(1 << (SLOTS - 6), np.int64)
    slots[np.asarray(filled["at"])] = np.asarray(filled["bits"])
    slots = slots.view(np.uint64)
    phrases = (counted(3, large, slots).repartition(1 + total // BUDGET, "branch")
               .mapInArrow(partial(_subtrees, least), "lang string, head string, tail string, n long"))
    if len(large):
        pairs = counted(2, large, slots).groupBy("lang", "head").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        phrases = phrases.union(pairs.select("lang", "head", F.lit(None).cast("string"), "n"))
    return words.select("lang", "word", "n"), settled(phrases, "phrase-counts")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 within: int = 50, most: int = 2_000) -> DataFrame:
    """The `most` closest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two or three words found `least` times is cut in two at its
    weakest point. `a`, `l` and `r` are the occurrences of the phrase and of its
    two parts, and `score` is a²/(l·r) in millionths, rounded down. A phrase is
    left out if one that holds it makes up `within` percent of its occurrences.
    `n` is the number of words in the language.
    """
    words, phrases = count_phrases(docs, text_col, lang_col, least)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = settled(words.where(F.col("n") >= least), "common-words")
    known, many = common.count(), phrases.count()
    first, second = (F.split_part("head", F.lit(" "), F.lit(k)) for k in (1, 2))
    pairs = phrases.where("tail IS NULL").select("lang", F.col("head").alias("phrase"), F.col("n").alias("a"), first.alias("w1"), second.alias("w2"))
    triples = phrases.where("tail IS NOT NULL").select(
        "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), F.col("n").alias("a"),
        first.alias("w1"), "head", F.concat_ws(" ", second, "tail").alias("rest"), F.col("tail").alias("w3"))

    def look_up(rows: DataFrame, key: str, name: str) -> DataFrame:
        table, size, word = (pairs, many, "phrase") if key in ("head", "rest") else (common, known, "word")
        side = table.select("lang", F.col(word).alias(key), F.col("a" if word == "phrase" else "n").alias(name))
        return rows.join(broadcast_if(side, size, 96), ["lang", key])

    def cut(left: str, right: str) -> Column:
        return F.struct(F.expr(SCORE.format(l=left, r=right)).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    for key, name in (("w1", "l1"), ("rest", "r1"), ("head", "l2"), ("w3", "r2")):
        triples = look_up(triples, key, name)
    triples = settled(triples.withColumns({"c1": cut("l1", "r1"), "c2": cut("l2", "r2")}), "phrases-of-three")
    holders = triples.select("lang", F.explode(F.array("head", "rest")).alias("phrase"), F.col("a").alias("held")).groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    pairs = look_up(look_up(pairs, "w1", "l1"), "w2", "r1").join(holders, ["lang", "phrase"], "left")
    pairs = pairs.where(F.col("held").isNull() | (100 * F.col("held") < within * F.col("a")))
    weakest = F.when(F.col("c2.score") < F.col("c1.score"), F.col("c2")).otherwise(F.col("c1"))
    scored = pairs.select("lang", "phrase", "a", cut("l1", "r1").alias("c")).union(triples.select("lang", "phrase", "a", weakest))
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", "n", "c.score")
