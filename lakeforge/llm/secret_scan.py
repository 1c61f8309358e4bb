"""Secrets in texts: known patterns, and strings of high entropy that no pattern names."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources import read_input

KINDS = ("assign", "access", "hex", "entropy")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
#: Character classes of candidate strings, and the bits per character from which a window of each is suspicious.
CLASSES = ((re.compile(r"[0-9A-F]+"), 3.2), (re.compile(r"[A-Za-z0-9]+"), 3.9), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9))
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Words of one case, capitalised or in camel case. No letters can be split in two ways, so the search stays linear.
_WORDS = r"(?:[a-z]++|[A-Z][a-z]++|(?>[A-Z]{2,}(?![a-z]))|[A-Z](?![A-Za-z]))++"
#: Strings that look random and are no secrets: UUIDs, digests named as such, single-case words, numbers, and names
#: and paths of which each part is a short number or words with at most two digits.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(sha\d+|md5)[-_=].*|[A-Za-z]?[a-z_=-]+|[A-Z_=-]+"
                     rf"|[0-9_=-]+|[/_-]*+(?:(?:{_WORDS}\d{{0,2}}+|\d{{1,8}}+)(?![A-Za-z0-9])[/_-]*+)++")
_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, threshold: float) -> list[tuple[int, int]]:
    """Stretches covered by windows whose Shannon entropy reaches ``threshold`` bits per character.

    The counts of a window follow from those of the one before: one character leaves, one enters.
    """
    counts: dict[str, int] = {}
    total, spans, limit = 0.0, [], WINDOW * (math.log2(WINDOW) - threshold)
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += _PART[n + 1] - _PART[n] if n < WINDOW else 0.0
        counts[char] = n + 1
        if end >= WINDOW:
            if total <= limit:
                if spans and end - WINDOW <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - WINDOW, end))
            gone = text[end - WINDOW]
            n = counts[gone]
            total += _PART[n - 1] - _PART[n]
            counts[gone] = n - 1
    return spans


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each secret, sorted; ``kind`` indexes :data:`KINDS`, ends are exclusive."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    # Where known spans start, in order, and how far they and all before them reach.
    starts = sorted(start for start, _, _ in found)
    reach = list(accumulate((end for _, _, end in sorted(found)), max))
    for m in _CANDIDATE.finditer(text):
        word = m.group()
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start() or ALLOWED.fullmatch(word):
            continue
        threshold = next(bits for allowed, bits in CLASSES if allowed.fullmatch(word))
        found += [(m.start() + start, 3, m.start() + end) for start, end in random_spans(word, threshold)]
    return sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, listed = ([], [], []), [], []
        for text in batch.column("text"):
            spans = find_secrets(text.as_py() or "")
            known = [s for s in spans if s[1] < 3]
            for kind in range(3):
                counts[kind].append(sum(s[1] == kind for s in known))
            digests.append(hashlib.sha256(_listed(known).encode()).hexdigest())
            listed.append(_listed(spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests), pa.array(listed, pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text, one row per input row.

    Three patterns name known forms: ``assign`` (a value of 6 or more characters given to a password, secret,
    token or API key), ``access`` (access key ids) and ``hex`` (24 or more lower-case hex digits). ``entropy``
    adds other strings of 20 or more characters that hold a window of high entropy, unless :data:`ALLOWED`
    explains them. ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` digests the spans of the
    three patterns. Null texts are empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scanned, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                      "spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(read_input(spark, folder, "documents"))
