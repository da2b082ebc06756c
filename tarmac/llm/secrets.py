"""Secrets in text: known formats, and strings that a primed compressor cannot shorten.

Besides assignments, access keys and long hexadecimal strings, a string near a
sensitive word is reported when it is new: its marginal size under zstandard,
primed with the surrounding text and a dictionary of common identifiers, stays
close to its length. Names and paths that the code around them repeats compress
well and are left alone. The lines of a private key block are reported as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tarmac.llm.shared import extended, ship

ship(__name__)

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"pass(?:word|wd|phrase)|secret|token|api_?key|credential|bearer|private|signature|auth", re.I | re.A)
KEYWORDS = ("pass", "secret", "token", "key", "credential", "bearer", "private", "signature", "auth")
LEAST_LENGTH = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")

# Lines of a key may stand in source code, with escaped line ends, quotes and plus signs between them.
_GAP = r"""(?:[\s"',]|\\[nr]|\+(?=\s))*+"""
KEY_BLOCK = re.compile(
    rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:{_GAP}[A-Za-z-]++: [^\n]*+)*+"
    rf"((?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:(?:{_GAP}[A-Za-z0-9+/=]{{1,15}}+){{1,2}}(?={_GAP}-----END))?)")
KEY_LINE = re.compile(r"(?:\\[nr])*([A-Za-z0-9+/=]{2,})")

# Identifiers and settings that ordinary source code holds near sensitive words.
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id api_key private_key public_key password_hash secret_name "
    "authorization authentication credentials configuration environment application certificate "
    "get_token set_password validate_signature token_expiration encrypt decrypt base64 sha256 https localhost "
    "AccessToken ClientSecret PrivateKey PublicKey getPassword setPassword AUTH_TOKEN SECRET_KEY API_KEY")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def novelty(text: str, start: int, end: int, around: int = 2000) -> float:
    """Marginal compressed bytes of text[start:end] for each of its characters."""
    known = f"{IDENTIFIERS} {text[max(0, start - around):start]} {text[end:end + around]}".encode()
    primed = zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    own = text[start:end].encode()
    return (len(primed.compress(own)) - len(primed.compress(b""))) / len(own)


def _near_words(text: str, reach: int) -> Iterator[tuple[int, int]]:
    """Long strings at most `reach` characters behind or before a sensitive word, or joined to it."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    ends = [end for _, end in words]
    for m in CANDIDATE.finditer(text) if words else ():
        start, end = m.span()
        k = bisect_right(ends, start)
        if k and start - ends[k - 1] <= reach:
            yield start, end
        elif k < len(words) and words[k][0] < end:
            yield from ((a, b) for a, b in ((start, words[k][0]), (words[k][1], end)) if b - a >= LEAST_LENGTH)
        elif k < len(words) and words[k][0] - end <= reach:
            yield start, end


class _Covered:
    """Stretches of a text that spans cover, apart and in order, so that each look-up is a binary search."""

    def __init__(self, found: list[tuple[str, int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(found, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def add(self, start: int, end: int) -> None:
        k = bisect_right(self.starts, start)
        self.starts.insert(k, start)
        self.ends.insert(k, end)

    def free(self, start: int, end: int) -> bool:
        k = bisect_right(self.ends, start)
        return k == len(self.ends) or end <= self.starts[k]


def spans(text: str, reach: int, least: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start; offsets are code points, end exclusive."""
    low, found = text.lower(), []
    sensitive = any(k in low for k in KEYWORDS)
    if sensitive:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    if sensitive:
        covered = _Covered(found)
        lines = [m.span(1) for block in KEY_BLOCK.finditer(text) for m in KEY_LINE.finditer(text, *block.span(1))]
        for start, end in lines:
            if covered.free(start, end):
                covered.add(start, end)
                found.append(("novel", start, end))
        for start, end in _near_words(text, reach):
            own = text[start:end]
            mixed = any(c.isdigit() for c in own) and any(c.isalpha() for c in own)
            if mixed and covered.free(start, end) and novelty(text, start, end) >= least:
                covered.add(start, end)
                found.append(("novel", start, end))
    order = {"assign": 0, "access": 1, "hex": 2, "novel": 3}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def _find(text_at: int, reach: int, least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans(t or "", reach, least)]
                 for t in batch.column(text_at).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])


def find_secrets(docs: DataFrame, text_col: str = "text", reach: int = 60, least_novelty: float = 0.7) -> DataFrame:
    """`docs` with `secrets`, an array of (kind, start, end) by start.

    Kinds are assign, access, hex and novel; the last are strings of 16 or
    more characters with letters and digits, within `reach` characters of a
    sensitive word on either side, whose novelty is at least `least_novelty`,
    and all lines of private key blocks, as far as no other kind covers them.
    A null or empty text has none. A column of that name is replaced.
    """
    docs = docs.drop("secrets")
    return docs.mapInArrow(partial(_find, docs.columns.index(text_col), reach, least_novelty),
                           extended(docs, f"secrets {SPANS}"))
