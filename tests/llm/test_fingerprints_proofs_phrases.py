"""SimHash groups, manifests and collocations against one-row-at-a-time versions.

All texts are made up for the tests. The tables hold nulls, empty texts, repeated
rows and ids, and columns named like the results.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import collocations, manifest, simhash
from tarmac.llm.components import connected_components

WORDS = "the of and river stone bridge old red House LAMP é ñandú x".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "Two words", "The river. The river; the\tRiver, of x"]
    texts += ["".join(rng.choice(WORDS) + rng.choice([" "] * 12 + ["  ", "\t", ". ", "\n", ", "]) for _ in range(rng.randrange(2, 90))) for _ in range(120)]
    texts += [texts[20], texts[20].upper(), texts[20] + " end", texts[21]]
    rows = [(i if i != 9 else 8, t, rng.choice(["en", "de", None, ""]), "made up", -1) for i, t in enumerate(texts)]
    rows += [(None, texts[20], "en", "x", 1), (None, "alone without an id", None, "x", 1), rows[30], rows[30]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, n long").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """The group number of each value, joining those that differ in few bits."""
    group = {v: i for i, v in enumerate(values)}
    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= radius and group[a] != group[b]:
            old, new = group[b], group[a]
            group = {v: new if g == old else g for v, g in group.items()}
    return group


def test_simhash_groups_equal_all_pairs(docs):
    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = groups({f for _, f in rows}, 3)
    first = defaultdict(list)
    for i, f in rows:
        first[group[f]] += [i] if i is not None else []
    want = [(i, f"{f:016x}", min(first[group[f]], default=None)) for i, f in rows]
    assert sorted(map(tuple, simhash.simhash_groups(docs).collect()), key=str) == sorted(want, key=str)
    assert simhash.simhash_groups(docs.where("false")).count() == 0


def test_some_mask_hides_any_three_bits():
    for dealt in ((), (5, 6)):
        masks = simhash.covering_masks(*dealt)
        assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))


@pytest.mark.parametrize("most", [simhash.CROWDED, 3])
def test_crowded_buckets_lose_no_link(spark, most):
    rng = random.Random(1)
    near = {sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) ^ 0x8F3A << 40 for _ in range(150)}
    values = near | {rng.getrandbits(64) for _ in range(50)}
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "bits long")
    found = defaultdict(set)
    for r in connected_components(simhash.near_fingerprints(table, 3, most)).collect():
        found[r.component].add(r.node % (1 << 64))
    want = defaultdict(set)
    for v, g in groups(values, 3).items():
        want[g].add(v)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def proofs(rows):
    """(id, leaf, subroot, root, siblings, folded root) of rows (id, part, leaf, claimed), one at a time."""
    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
        return out

    def climb(tree, i, folded, beside):
        for level in tree[:-1]:
            run = i - i % 8
            left, right = level[run:i], level[i + 1:run + 8]
            beside, folded, i = beside + left + right, digest("".join([*left, folded, *right])), i // 8
        return folded, beside

    parts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2:])):
        parts[r[1]].append(r)
    parts = sorted(parts.items(), key=lambda p: (p[0] is not None, (p[0] or "").encode()))
    trees = [levels([r[2] for r in members]) for _, members in parts]
    top = levels([t[-1][0] for t in trees])
    for k, (_, members) in enumerate(parts):
        for i, r in enumerate(members):
            folded, beside = climb(top, k, *climb(trees[k], i, r[3], []))
            yield r[0], r[2], trees[k][-1][0], top[-1][0], "".join(beside), folded, folded == top[-1][0]


@pytest.mark.parametrize("broadcast", [manifest.BROADCAST, 5 * manifest.NODE_BYTES])
def test_proofs_equal_a_tree_built_row_by_row(docs, monkeypatch, broadcast):
    monkeypatch.setattr(manifest, "BROADCAST", broadcast)
    read = lambda *values: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    many = docs.withColumn("lang", F.when(F.col("doc_id") > 40, F.concat("lang", (F.col("doc_id") % 11).cast("string"))).otherwise(F.col("lang")))
    for table in (docs, many, docs.where("doc_id = 3"), docs.where("false")):
        rows = [(r.doc_id, r.lang, read(r.doc_id, r.text), read(r.doc_id, r.text and r.text.replace("L", "l"))) for r in table.collect()]
        got = manifest.prove_rows(table, "doc_id", "lang", manifest.row_digest("doc_id", "text"), manifest.row_digest("doc_id", F.translate("text", "L", "l")))
        got = got.select("id", "leaf", "subroot", "root", F.lower(F.hex("proof")), "folded_root", "verified")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(proofs(rows), key=str)


def phrases(rows, least, within, most):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = {q for p, a in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= within * found[q]}
        scored = []
        for p, a in kept.items():
            if p not in held:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, p.decode(), -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("budget", [collocations.BUDGET, 60])
def test_collocations_equal_plain_counting(docs, monkeypatch, budget):
    monkeypatch.setattr(collocations, "BUDGET", budget)
    rows = [("und" if r.lang is None else r.lang, r.text) for r in docs.collect()]
    got = collocations.collocations(docs, least=4, most=70).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    want = sorted(phrases(rows, 4, 50, 70))
    assert len(want) > 100 and sorted(map(tuple, got)) == want
    assert collocations.collocations(docs.where("false")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 7_999_999_999_999, 8_000_000_000_001, 9_999_999_999_999
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(F.expr(collocations.SCORE.format(l="l", r="r"))).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


def test_phrases_are_passed_on_in_small_batches(monkeypatch):
    monkeypatch.setattr(collocations, "ROWS", 7)
    none = np.zeros(0, np.uint64)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 2, "text": ["one two three four five six seven eight nine ten", "one two"]})
    found = list(collocations._phrases(1, none, none, iter([batch])))
    assert max(b.num_rows for b in found) == 7 and sum(b.num_rows for b in found) == 10


@pytest.mark.parametrize("width", [1, 2, 3])
def test_only_passed_on_phrases_are_spelt_out(monkeypatch, width):
    monkeypatch.setattr(collocations, "ROWS", 7)
    none, every = np.zeros(0, np.uint64), np.full(1 << (collocations.SLOTS - 6), np.iinfo(np.uint64).max)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(f"word{k}" for k in range(3000))]})
    large = np.concatenate([np.asarray(b["branch"]) for b in collocations._phrases(1, none, none, iter([batch]))]).view(np.uint64)
    found = list(collocations._phrases(width, large if width == 2 else none, every, iter([batch])))
    assert sum(b.num_rows for b in found) == 3000 - (width > 1)
    assert max(b.get_total_buffer_size() for b in found) < 2000  # a part of a larger batch would hold all of it
