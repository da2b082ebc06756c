"""Keep one occurrence of every line, exact or slightly changed.

Lines are normalised to their words, A-Z in lower case. Equal ones share a
hash. Longer lines also get a SimHash signature of their longer words, as the
shortest ones are much the same in every line, and shorter lines one of their
letter pairs; lines that agree in one of its blocks meet. A few changes flip many
bits of a line with few words, so the text itself is cut into pigeonhole blocks
too: lines also meet if a third of their words is equal. In those of up to nine
words it is a third of the letters, half of them up to three words, or all words
but one. Those with few differing bits stay together, and their texts are
compared by edit distance. Of each connected group the first occurrence stays,
by document id and line number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.decontaminate import SEPARATORS
from tarmac.llm.shared import broadcast_if, light_batches, settled, ship
from tarmac.llm.words import byte_table, find_words, hash_words, mix, slices

ship(__name__)

WORDS_FROM, LETTERS_TO = 8, 9  # words from which a line has a signature of words, and up to which one of letters
LEAST_REST = 3              # words that short lines must share to meet without the remaining one
HALVES_TO = 3               # words up to which a line is cut in two, not in three
PIECE_SIZES = np.unique([x << k for k in range(40) for x in (1, 3)])  # few sizes, so a line with a word more is cut alike
LANE = 255                  # most values that one lane of a sum can count
SHORT_BYTES, LEAST_WORDS = 3, 4  # words so short are left out of a signature if so many others remain
BLOCK_STARTS, BLOCK_BITS = (0, 14, 28, 43), 21  # pigeonhole blocks in each half of the 128-bit signature
NEAR_BITS = 32              # most bits in which signatures of compared lines differ
PART = 2_000                # lines compared with each other at once
FEW = 128                   # lines of a block value whose signatures are compared along with other blocks'
RUN_EDITS, RUN_BITS = 3, 2_048  # runs of three letters that one edit breaks at most, and bits that stand for a text's runs

_LANES = np.array([sum(((n >> b) & 1) << (8 * b) for b in range(8)) for n in range(256)], dtype=np.uint64)


def _signatures(h: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128-bit SimHash of each run of hashes: bits that more than half of them have."""
    out = []
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # runs too long for a lane are summed in pieces
    pieces = -(-counts.astype(np.int64) // LANE)
    lead = np.cumsum(pieces) - pieces
    first = np.repeat(first, pieces) + LANE * (np.arange(pieces.sum()) - np.repeat(lead, pieces))
    for values in (h, mix(h ^ np.uint64(0x5851F42D4C957F2D))):
        each = values.view(np.uint8).reshape(-1, 8)
        ones = np.stack([np.add.reduceat(_LANES[each[:, n]], first) for n in range(8)], axis=1).view(np.uint8)
        if len(ones) > len(counts):
            ones = np.add.reduceat(ones, lead, axis=0, dtype=np.uint64)
        out.append(np.packbits(ones > (counts // 2)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0])
    return out[0], out[1]


def _letter_pairs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each byte of the given words and the one after it, or the word's end."""
    sizes = end - start
    at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    own = data[at].astype(np.uint64)
    own[(own >= 65) & (own <= 90)] += np.uint64(32)
    following = np.append(own[1:], np.uint64(0))
    following[np.cumsum(sizes) - 1] = 0
    return mix((own << np.uint64(8) | following) * np.uint64(0x9E3779B97F4A7C15))


def _pieces(h: np.ndarray, counts: np.ndarray, parts: int) -> np.ndarray:
    """A row of hashes for each run of hashes: of its first piece, its last one, and the second if there are three `parts`.

    Fewer changes than parts leave one piece as it was.
    """
    size = PIECE_SIZES[np.maximum(np.searchsorted(PIECE_SIZES, counts // parts, side="right") - 1, 0)]
    end = np.cumsum(counts)
    start = end - counts
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h))))
    borders = [(start, np.minimum(start + size, end)), (np.maximum(end - size, start), end), (start + size, start + 2 * size)][:parts]
    return np.stack([mix(sums[b] - sums[a] + np.uint64(n + 1)) for n, (a, b) in enumerate(borders)], axis=1)


def _rests(h: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of word hashes, one hash of all words and one without each of them, in any order.

    The second array tells the run of each hash.
    """
    first, h = np.cumsum(counts) - counts, mix(h)
    total = np.add.reduceat(h, first) if len(first) else h
    rests = np.insert(np.repeat(total, counts) - h, first, total)
    sizes = np.insert(np.repeat(counts - 1, counts), first, counts)
    keep = sizes >= LEAST_REST
    return mix(rests[keep]), np.repeat(np.arange(len(counts)), counts + 1)[keep]


def _keys(h: np.ndarray, counts: np.ndarray, pairs: np.ndarray, letters: np.ndarray) -> pa.Array:
    """For each line, the hashes of the parts of its text by which it meets others.

    `pairs` holds the letter pairs of the lines of up to LETTERS_TO words, `letters` how many each has.
    """
    short, long = np.flatnonzero(counts <= LETTERS_TO), np.flatnonzero(counts > LETTERS_TO)
    of_short = np.repeat(counts <= LETTERS_TO, counts)
    rests, run = _rests(h[of_short], counts[short])
    thirds = _pieces(h[~of_short], counts[long], 3)
    owners, found = [short[run], np.repeat(long, 3)], [rests, thirds.ravel()]
    for parts, chosen in ((2, counts[short] <= HALVES_TO), (3, counts[short] > HALVES_TO)):
        owners.append(np.repeat(short[chosen], parts))
        found.append(_pieces(pairs[np.repeat(chosen, letters)], letters[chosen], parts).ravel())
    owner = np.concatenate(owners)
    values = np.concatenate(found)[np.argsort(owner, kind="stable")]
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(counts)))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, line, node, high, low, letters_high, letters_low, pieces) for every line with a word.

    Signatures that a line of its number of words does not have are null.
    """
    table = byte_table(SEPARATORS)
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for i, _, data, borders in slices(batch.column(1)):
            start, end, words = find_words(data, borders, table)
            if not len(start):
                continue
            h = hash_words(data, start, end)
            breaks = np.flatnonzero(data == 10)
            row = np.repeat(np.arange(len(borders) - 1), np.diff(words))
            line = np.searchsorted(breaks, start) - np.searchsorted(breaks, borders)[row]
            first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (line[1:] != line[:-1]))))
            counts = np.diff(np.append(first, len(h)))
            place = np.arange(len(h)) - np.repeat(first, counts)
            node = mix(np.add.reduceat(mix(h + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first))
            long, short = counts >= WORDS_FROM, counts <= LETTERS_TO
            telling = end - start > SHORT_BYTES
            telling |= np.repeat(np.add.reduceat(telling.astype(np.int64), first) < LEAST_WORDS, counts)
            told = np.add.reduceat(telling.astype(np.int64), first)[long]
            by_words = _signatures(h[telling & np.repeat(long, counts)], np.cumsum(told) - told, told.astype(np.uint64))
            few = np.repeat(short, counts)
            letters = np.add.reduceat(end - start, first)[short]
            pairs = _letter_pairs(data, start[few], end[few])
            by_letters = _signatures(pairs, np.cumsum(letters) - letters, letters.astype(np.uint64))
            spread = lambda values, has: pa.array(values).take(pa.array(np.cumsum(has) - 1, mask=~has))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[i + row[first]]), pa.array(line[first]), pa.array(node.view(np.int64)),
                 *(spread(x.view(np.int64), long) for x in by_words), *(spread(x.view(np.int64), short) for x in by_letters),
                 _keys(h, counts, pairs, letters)],
                ["doc_id", "line", "node", "high", "low", "letters_high", "letters_low", "pieces"])


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each signature of `a` differs from each of `b` in few bits."""
    return (np.bitwise_count(a[0][:, None] ^ b[0]) + np.bitwise_count(a[1][:, None] ^ b[1]).astype(np.int64)) <= NEAR_BITS


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted `batches`, cut anew so that rows with equal first columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(0))
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _group_sizes(keys: np.ndarray) -> np.ndarray:
    """Number of rows of each run of equal keys."""
    return np.diff(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))))


def _near_pairs(signatures: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with near signatures within runs of `sizes` rows: neighbours first, then those two apart, and so on."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place)
    for k in range(1, sizes.max(initial=0)):
        at = at[place[at] >= k]
        bits = np.bitwise_count(signatures[0, at] ^ signatures[0, at - k]) + np.bitwise_count(signatures[1, at] ^ signatures[1, at - k])
        near = at[bits <= NEAR_BITS]
        yield near, near - k


def _chained(signatures: np.ndarray) -> np.ndarray:
    """For each of many signatures, the first one that a chain of near ones leads to."""
    lead = np.arange(signatures.shape[1])
    for k in range(0, len(lead), 256):  # a tile of 256 lines against all earlier ones
        some = _near(signatures[:, k:k + 256], signatures[:, :k + 256])
        for n in np.flatnonzero(some.sum(axis=1) > 1):
            near = np.unique(lead[:k + 256][some[n]])
            if len(near) > 1:
                lead[np.isin(lead, near)] = near[0]
    return lead


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, cluster, high, low): lines of one block value chained by near signatures; lone lines are left out.

    A cluster is named by its members, so lines that meet in several blocks form one cluster.
    """
    for batch in _whole_groups(batches):
        sizes = _group_sizes(np.asarray(batch.column(0)))
        met = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(met):
            continue
        sizes, (node, high, low, letters) = sizes[sizes > 1], (np.asarray(c)[met] for c in batch.columns[1:])
        signatures, lead = np.stack([high, low]).view(np.uint64), np.arange(len(met))
        few = np.repeat(sizes <= FEW, sizes)
        own = np.flatnonzero(few)
        a, b = (own[np.concatenate(x)] for x in zip((own[:0], own[:0]), *_near_pairs(signatures[:, few], sizes[sizes <= FEW]), strict=True))
        while (lead[a] != lead[b]).any():
            np.minimum.at(lead, a, lead[b])
            np.minimum.at(lead, b, lead[a])
        ends = np.cumsum(sizes)
        for n in np.flatnonzero(sizes > FEW):
            first = ends[n] - sizes[n]
            lead[first:ends[n]] = first + _chained(signatures[:, first:ends[n]])
        members, names = np.bincount(lead, minlength=len(lead)), np.zeros(len(lead), np.uint64)
        np.add.at(names, lead, mix(node.view(np.uint64)))
        keep = members[lead] > 1
        cluster = (names[lead] ^ letters.view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (node, cluster, high, low)], ["node", "cluster", "high", "low"])


def edit_similarity(a: str, b: str, least: float = 0.0) -> float:
    """1 less the edit distance as a share of the longer text; 1 for two empty ones.

    Once it is certain to be below `least`, the answer is 0. The distance of two
    beginnings of equal length, less the difference in length of the texts, is
    never more than that of the texts.
    """
    longest = max(len(a), len(b))
    most, apart = (1 - least) * longest + 1e-6, abs(len(a) - len(b))
    if apart > most:
        return 0.0
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:][::-1], b[same:][::-1]
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    if not a or not b:
        return 1 - max(len(a), len(b)) / longest if longest else 1.0
    # bit-parallel dynamic programming: one column of the table is one integer
    masks: dict[str, int] = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    up, down = full, 0
    for n, c in enumerate(b, 1):
        match = masks.get(c, 0)
        across = (((match & up) + up) ^ up) | match
        rise, fall = down | full & ~(across | up), up & across
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | full & ~(match | down | rise), rise & (match | down)
        if n % 32 == 0 and n <= len(a):
            start = (1 << n) - 1
            if n + (up & start).bit_count() - (down & start).bit_count() > most + apart:
                return 0.0
    return 1 - (len(b) + up.bit_count() - down.bit_count()) / longest


def _letter_runs(text: str) -> set[tuple[str, ...]]:
    """The different runs of three letters of a text."""
    return set(zip(text, text[1:], text[2:], strict=False))


def _rewriting_cost(old: list[str], new: list[str]) -> int:
    """Letters it takes at most to turn one text into the other, given their words.

    Walks both texts at once and leaves out, adds or replaces a word where they
    differ, so the result is never below the edit distance.
    """
    cost = i = j = 0
    ends = len(old), len(new)
    while i < ends[0] and j < ends[1]:
        x, y = old[i], new[j]
        if x != y:
            ahead = old[i + 1:i + 2], new[j + 1:j + 2]
            if ahead[0] != ahead[1] and ahead[0] == [y]:
                cost += len(x) + 1
                j -= 1
            elif ahead[0] != ahead[1] and ahead[1] == [x]:
                cost += len(y) + 1
                i -= 1
            else:
                cost += max(len(x), len(y))
        i, j = i + 1, j + 1
    return cost + sum(len(x) + 1 for x in old[i:] + new[j:])


def similar_enough(a: str, b: str, least: float) -> bool:
    """Whether the edit similarity is at least `least`.

    Two bounds settle most pairs without the table. Rewriting differing words
    costs no less than the edit distance; and as one edit breaks at most three
    runs of three letters, a third of the runs that only one text has costs no more.
    """
    longest = max(len(a), len(b), 1)
    if 1 - _rewriting_cost(a.split(" "), b.split(" ")) / longest >= least:
        return True
    old, new = _letter_runs(a), _letter_runs(b)
    return max(len(old - new), len(new - old)) <= RUN_EDITS * ((1 - least) * longest + 1e-6) and edit_similarity(a, b, least) >= least


def _run_bits(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """For each text a row of RUN_BITS bits, in which each of its runs of three letters sets one.

    A bit that only one of two texts has stands for at least one run that the other lacks.
    """
    out = []
    for k in range(0, len(texts), 256):
        sizes = lengths[k:k + 256]
        code = np.frombuffer("".join(texts[k:k + 256]).encode("utf-32-le"), dtype=np.uint32)
        row = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.flatnonzero(row[2:] == row[:-2])
        run = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
        run = (run ^ run >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        held = np.zeros((len(sizes), RUN_BITS), dtype=bool)
        held[row[whole], run[whole] % np.uint32(RUN_BITS)] = True
        out.append(np.packbits(held, axis=1).view(np.uint64))
    return np.concatenate(out)


def _similar(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the similar lines of each group; lines already joined are not compared again."""
    for batch in _whole_groups(batches):
        keys, nodes, high, low = (np.asarray(c) for c in batch.columns[:4])
        texts = batch.column(4).to_pylist()
        lengths = np.array([len(x) for x in texts])
        held, lead, links = _run_bits(texts, lengths), np.arange(len(texts)), []
        for a, b in _near_pairs(np.stack([high, low]).view(np.uint64), _group_sizes(keys)):
            most = (1 - least) * np.maximum(lengths[a], lengths[b]) + 1e-6
            likely = (lead[a] != lead[b]) & (np.abs(lengths[a] - lengths[b]) <= most)
            a, b, most = a[likely], b[likely], most[likely]
            only = [np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64) for x, y in ((held[a], held[b]), (held[b], held[a]))]
            likely = np.maximum(*only) <= RUN_EDITS * most
            for m, n in zip(a[likely].tolist(), b[likely].tolist(), strict=True):
                if lead[m] != lead[n] and similar_enough(texts[m], texts[n], least):
                    links.append((m, n))
                    lead[lead == lead[m]] = lead[n]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[ends[:, k]]) for k in (0, 1)], ["a", "b"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalised text of the wanted lines of each document."""
    spaced = bytes(32 if b in SEPARATORS else b for b in range(256)).lower()
    for batch in batches:
        nodes, texts = [], []
        for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            lines = text.encode().split(b"\n")
            for w in wanted:
                if w["line"] < len(lines):  # another text may share the id
                    nodes.append(w["node"])
                    texts.append(b" ".join(lines[w["line"]].translate(spaced).split()).decode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(texts, pa.string())], ["node", "text"])


def _fuzzy_links(rows: DataFrame, distinct: DataFrame, least: float) -> DataFrame:
    """(a, b) between different lines that are similar enough, joining each group of them."""
    blocks = F.array(*(F.shiftright(half, start).bitwiseAND((1 << BLOCK_BITS) - 1) + (n << BLOCK_BITS)
                       for n, (half, start) in enumerate(product(("high", "low"), BLOCK_STARTS))))
    signed = (distinct.where("high IS NOT NULL").select("node", "high", "low", F.lit(0).cast("long").alias("letters"),
                                                         F.when(F.col("letters_high").isNull(), F.col("pieces"))
                                                         .otherwise(F.array().cast("array<bigint>")).alias("pieces"))
              .union(distinct.where("letters_high IS NOT NULL").select("node", "letters_high", "letters_low", F.lit(1).cast("long"), "pieces")))
    apart = F.transform(blocks, lambda b: b + (F.shiftleft("letters", 32)))
    met = settled(signed.select(F.explode(F.concat(apart, "pieces")).alias("block"), "node", "high", "low", "letters")
                  .repartition("block").sortWithinPartitions("block")
                  .mapInArrow(_meetings, "node long, cluster long, high long, low long").distinct(), "line-meetings")
    wanted = settled(met.select("node").distinct().join(distinct, "node").groupBy("first.doc_id")
                     .agg(F.collect_list(F.struct("first.line", "node")).alias("wanted")), "wanted-lines")
    asked = wanted.agg(F.coalesce(F.sum(F.size("wanted")), F.lit(0))).first()[0]
    texts = settled(rows.join(broadcast_if(wanted, asked, 48), "doc_id").select("text", "wanted")
                    .mapInArrow(_texts, "node long, text string").dropDuplicates(["node"]), "line-texts")
    # a cluster is cut into parts, and each pair of parts is compared once
    parts = met.groupBy("cluster").agg(F.ceil(F.count("*") / PART).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    places = (met.join(parts, "cluster").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("node", "high", "low", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("key")))
    return (places.join(texts, "node")
            .select("key", "node", "high", "low", "text").repartition("key").sortWithinPartitions("key", "node")
            .mapInArrow(partial(_similar, least), "a long, b long"))


def _without(text_at: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
        for i, lines in enumerate(removed):
            if lines:
                gone = set(lines)
                left = [x for n, x in enumerate(texts[i].split("\n")) if n not in gone]
                texts[i] = "\n".join(left) if any(x.strip() for x in left) else None
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([len(r or ()) for r in removed], pa.int64())],
                                         batch.schema.names).set_column(text_at, batch.schema.field(text_at),
                                                                        pa.array(texts, batch.schema.field(text_at).type))


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_similarity: float = 0.85) -> DataFrame:
    """`docs` with repeated lines taken out of their text, and `removed_lines`, their number.

    A text of which nothing is left becomes null; texts without repeated lines
    stay as they are, null and empty ones too. Blank lines and lines without a
    letter or digit are never removed. Rows that repeat an id count as one
    document and keep the same lines; rows without an id are left alone. A
    column called removed_lines is replaced.

    Lines also match when slightly changed. From three words on, practically all
    with one changed letter are found, and about nine in ten or more with two
    from four words on; with three it is half at ten words and more in longer lines.
    Lines of one or two words are found less often.
    """
    docs = light_batches(docs.drop("removed_lines"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    lines = settled(rows.mapInArrow(_lines, "doc_id long, line long, node long, high long, low long, "
                                    "letters_high long, letters_low long, pieces array<long>"), "lines")
    distinct = settled(lines.groupBy("node").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"),
        *(F.min(c).alias(c) for c in ("high", "low", "letters_high", "letters_low", "pieces"))), "distinct-lines")
    groups = connected_components(_fuzzy_links(rows, distinct, least_similarity))
    placed = distinct.join(groups, "node", "left").select("node", "n", "component", "first")
    joined = placed.where("component IS NOT NULL")
    kept = joined.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = settled(joined.join(kept, "component").select("node", "kept").union(
        placed.where("component IS NULL AND n > 1").select("node", "first")), "repeated-lines")
    removed = settled(lines.select("doc_id", "line", "node").join(repeated, "node")
                      .where("doc_id <> kept.doc_id OR line <> kept.line")
                      .groupBy("doc_id").agg(F.collect_set("line").alias("removed_lines")), "removed-lines")
    size = removed.agg(F.coalesce(F.sum(F.size("removed_lines")), F.lit(0))).first()[0]
    shape = docs.withColumn("removed_lines", F.lit(0).cast("long")).schema
    found = docs.join(broadcast_if(removed.withColumnRenamed("doc_id", "_id"), size + removed.count(), 40),
                      F.col(id_col).cast("long") == F.col("_id"), "left").drop("_id")
    return found.mapInArrow(partial(_without, docs.columns.index(text_col)), shape)
