"""Corpus operators over whole texts, against plain versions and without the package on executors.

All texts, names, addresses and keys are made up for the tests.
"""

import os
import random
import re
import subprocess
import sys
from itertools import combinations
from pathlib import Path

from tarmac.llm.line_dedup import dedupe_lines, edit_similarity, similar_enough
from tarmac.llm.ngram_join import similar_documents
from tarmac.llm.personal_data import sanitise
from tarmac.llm.secrets import spans

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

WITHOUT_PACKAGE = """
import sys
sys.path.insert(0, sys.argv[1])  # of this process only; workers do not inherit it
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def importable(batches):
    from importlib.util import find_spec
    for batch in batches:
        yield batch.assign(found=find_spec("tarmac") is not None)[["found"]]

assert not spark.range(1).mapInPandas(importable, "found boolean").first().found
from tarmac.llm.language_id import identify_language, learn_languages
docs = spark.createDataFrame([(1, "en", "the house and the garden"), (2, "de", "das haus und der garten")], "doc_id long, lang string, text string")
print("languages", *(r.lang_pred for r in identify_language(docs, learn_languages(docs)).orderBy("doc_id").collect()))
"""


def _text(random_, n):
    return " ".join(random_.choice(WORDS) for _ in range(n))


def test_names_far_from_their_address_are_removed(spark):
    r = random.Random(1)
    rows = [(f"By Li Ng\n{_text(r, 120)}\nWrite to ng@paper.example", "a", "b", 1) for _ in range(6)]
    rows += [(f"By the desk, write to us\n{_text(r, 60)}", "a", "b", 1) for _ in range(80)]
    out = sanitise(spark.createDataFrame(rows, "text string, words string, names string, _row int")).collect()
    for row in out:
        body = row.text.replace("Li Ng", " ").replace("ng@paper.example", "[EMAIL]")
        assert row.sanitised == body and (row.words, row.names, row._row) == ("a", "b", 1)


def test_near_copies_disclose_nothing(spark):
    r = random.Random(2)
    copied = f"{_text(r, 60)} quixotic zebrafish rare@mail.example {_text(r, 60)}".split()
    rows = [(_text(r, 60),) for _ in range(100)]
    for _ in range(8):
        changed = list(copied)
        changed[r.randrange(50)] = "other"
        rows.append((" ".join(changed),))
    out = sanitise(spark.createDataFrame(rows, "text string")).collect()
    assert {s.kind for row in out for s in row.personal} == {"email"}
    assert sum("quixotic zebrafish [EMAIL]" in row.sanitised for row in out) == 8


def test_languages_without_the_package_on_executors(tmp_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", WITHOUT_PACKAGE, str(Path(__file__).parents[2]), tmp_dir],
                          cwd=tmp_dir, env=env, capture_output=True, text=True, timeout=300)
    assert "languages en de" in done.stdout, done.stderr[-3000:]


def test_new_strings_never_overlap_other_spans():
    r = random.Random(3)
    letters = "ABCDEFGHabcdefgh0123456789"
    parts = [f"{r.choice(['token = ', 'bearer ', 'secret '])}{''.join(r.choice(letters) for _ in range(24))}" for _ in range(400)]
    text = " ".join(parts)
    found = spans(text, 60, 0.7)
    covered = [0] * len(text)
    for _, start, end in found:
        for i in range(start, end):
            covered[i] += 1
    assert max(covered) == 1 and len(found) == len(parts)


def test_similar_documents_equal_all_pairs_with_frequent_shingles(spark):
    r = random.Random(4)
    shared = [_text(r, 30).split() for _ in range(4)]
    texts = []
    for _ in range(160):  # passages that many texts share make long prefixes worth while
        words = r.choice(shared) + r.choice(shared) + _text(r, r.choice([0, 4, 8, 30])).split()
        if r.random() < 0.5:
            words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (re.findall(r"\S+", t) for t in texts)]
    group = list(range(len(sets)))
    for a, b in combinations(group[:], 2):
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(group)


def test_bounds_agree_with_the_edit_distance():
    r, seen = random.Random(5), set()
    for _ in range(3000):
        words = _text(r, r.choice([0, 1, 3, 10, 25])).split()
        other = list(words)
        for _ in range(r.randrange(6)):
            if other:
                k = r.randrange(len(other))
                other[k:k + 1] = r.choice([[], [r.choice(WORDS)], [other[k], "x"], [other[k][1:]]])
        a, b = " ".join(words), " ".join(other)
        enough = edit_similarity(a, b) >= 0.85
        assert similar_enough(a, b, 0.85) == enough and similar_enough(b, a, 0.85) == enough
        seen.add(enough)
    assert seen == {True, False}


def test_lines_with_a_changed_letter_are_found_at_every_length(spark):
    """Made-up lines, and copies in which one letter is another; all pairs else are far apart."""
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows, wanted = [], {}
    for words in (3, 5, 10, 20, 60):
        for _ in range(100):
            line = " ".join("".join(draw.choices(letters, k=draw.randint(4, 10))) for _ in range(words))
            at = draw.choice([i for i, c in enumerate(line) if c != " "])
            rows += [(len(rows), line), (len(rows) + 1, line[:at] + draw.choice(letters.replace(line[at], "")) + line[at + 1:])]
            wanted[len(rows) - 1] = words
    gone = {r.doc_id for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines > 0").collect()}
    assert gone <= wanted.keys()
    for words in set(wanted.values()):
        assert sum(wanted[i] == words for i in gone) >= 95, words
