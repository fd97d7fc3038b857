"""Secret scans: credential patterns, and random strings that a vocabulary encodes badly.

Natural text and code names take few tokens for their length; keys and
passwords are random and take many.  A long run of key characters, or a part of
one, with a low number of characters per token is reported unless it is a digest
or an identifier of a known form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.vocabulary import encoding, read_ranks
from rowforge.session import read_table

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 12

#: Runs of key characters that are long enough to judge.
MIN_RUN = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RUN},}}")
#: What paths, names and assignments join with a key into one run.
PART = re.compile(r"[^/=_-]+")
#: Random letters and digits take about 1.5 characters per token, words and names over 2.
MAX_CHARS_PER_TOKEN = 1.9
#: MD5, SHA-1, SHA-2 digests in hexadecimal, and UUIDs.
KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"
)
MASK = "[secret]"

_SPANS = "array<struct<kind:string,start:long,end:long>>"


def _random_parts(run: str, tokenizer) -> list[tuple[int, int]]:
    """Spans of neighbouring parts of a run that together take many tokens for their length.

    A part scores by its tokens above what MAX_CHARS_PER_TOKEN allows; the spans
    are those whose sum no longer or shorter span around them exceeds.
    """
    done, spans, total = [], [], 0.0  # each span: start, end, sum before it, sum after it
    for m in PART.finditer(run):
        before = total
        total += MAX_CHARS_PER_TOKEN * len(tokenizer.encode_ordinary(m[0])) - len(m[0])
        if total < before:
            continue
        start = m.start()
        while True:
            k = next((k for k in range(len(spans) - 1, -1, -1) if spans[k][2] < before), None)
            if k is None:
                done += spans
                spans = []
                break
            if spans[k][3] >= total:
                break
            start, _, before, _ = spans[k]
            del spans[k:]
        spans.append((start, m.end(), before, total))
    return [(start, end) for start, end, *_ in done + spans]


def _random_spans(run: str, tokenizer) -> list[tuple[int, int]]:
    """The whole run if it looks random, else those of its parts that do."""
    random = lambda part: len(part) <= MAX_CHARS_PER_TOKEN * len(tokenizer.encode_ordinary(part))
    spans = [(0, len(run))] if KNOWN.fullmatch(run) or random(run) else _random_parts(run, tokenizer)
    judged = lambda part: len(part) >= MIN_RUN and re.search("[A-Za-z]", part) and not KNOWN.fullmatch(part)
    return [(start, end) for start, end in spans if judged(run[start:end])]


def find_secrets(text: str, tokenizer) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in a text, by start and then kind; offsets count code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    at = 0
    for begin, _, end in [*sorted(found), (len(text), 0, len(text))]:
        for m in RUN.finditer(text, at, max(at, begin)):  # between the patterns' matches
            found += [(m.start() + a, 3, m.start() + b) for a, b in _random_spans(m[0], tokenizer)]
        at = max(at, end)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(text: str | Column = "text", ranks_path: str | None = None) -> Column:
    """Spans of secrets in a text column, each with kind, start and end (exclusive).

    Kinds: ``assign`` (a credential word given a value), ``access`` (cloud
    access key ids), ``hex`` (long hexadecimal runs) and ``random`` (runs, or parts
    of them, that the vocabulary encodes badly and no pattern covers).  A null or empty text
    has none.
    """
    ranks = read_ranks(ranks_path)

    @F.pandas_udf(_SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = encoding(ranks)
        for texts in batches:
            found = [find_secrets(text or "", tokenizer) for text in texts]
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], dtype=object)

    return spans(text)


def mask_spans(text: str, starts: list[int], ends: list[int], mask: str) -> str:
    """Replace spans, given by start, with ``mask``; overlapping spans become one."""
    parts, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; a null text stays null."""
    ranks = read_ranks(ranks_path)

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = encoding(ranks)
        for texts in batches:
            yield pd.Series([t if t is None else _masked(t, tokenizer, mask) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(text_col))


def _masked(text: str, tokenizer, mask: str) -> str:
    spans = find_secrets(text, tokenizer)
    return mask_spans(text, [s[1] for s in spans], [s[2] for s in spans], mask) if spans else text


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by kind, a digest of the pattern matches and all spans, for every document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans().alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"),
    )
