"""Removal of passages that repeat across or within documents, by sliding sentence spans.

Every run of a few consecutive sentences is hashed; a run found more than once
anywhere is a repeat.  Its first occurrence (by document id, then position)
stays, and sentences covered by any other occurrence go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.tables import id_or_lowest, text_bytes, unused
from rowforge.session import read_table

#: Consecutive sentences that are hashed together.
RUN = 3
#: Words that a run has at least; fewer are too common to be a copied passage.
MIN_WORDS = 12

#: A sentence ends at a line end, or at a stop before a blank; blanks after it belong to it.
_END = re.compile(rb"[.!?]+\s+|\n\s*")
_WORD = re.compile(rb"(\S+)\s*")
#: Longer sentences are compared in parts of about PART_WORDS words.
LONG_SENTENCE = 12
PART_WORDS = 6
#: Runs in this order have the first of each hash before its repeats.
ORDER = ["known", "h1", "h2", "doc", "own", "at"]


def sentences(text: bytes) -> list[bytes]:
    """Cut a text into sentences whose concatenation is the text.

    A sentence of over LONG_SENTENCE words falls into parts: it is also cut
    after every word whose checksum is a multiple of PART_WORDS, so the same
    passage is cut alike wherever it stands.
    """
    parts = []
    for sentence in _cut(text, (m.end() for m in _END.finditer(text))):
        if sentence.count(b" ") < LONG_SENTENCE:
            parts.append(sentence)
        else:
            words = _WORD.finditer(sentence)
            parts += _cut(sentence, [m.end() for m in words if crc32(m[1].lower()) % PART_WORDS == 0])
    return parts


def _cut(text: bytes, ends: Iterable[int]) -> list[bytes]:
    ends = list(ends)
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)]) if b > a]


def _runs(parts: list[bytes], run: int, min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """(hash, second hash, start, end) of every run of sentences.

    A run has at least ``run`` sentences and goes on until it has ``min_words`` words.
    """
    words = [part.lower().split() for part in parts]
    plain = [b" ".join(w) for w in words]
    counts = [0, *accumulate(map(len, words))]
    for start in range(len(parts)):
        end = max(start + run, bisect_left(counts, counts[start] + min_words))
        if end > len(parts):
            break
        whole = xxhash.xxh3_128_intdigest(b" ".join(plain[start:end]))
        yield (whole >> 64) - (1 << 63), (whole & (1 << 32) - 1) - (1 << 31), start, end


def _repeats(rows: pd.DataFrame) -> np.ndarray:
    """Which of the sorted rows repeat a run that an earlier row has at another place."""
    known, h1, h2, doc, own, at = (rows[c].to_numpy() for c in ORDER)
    new = np.ones(len(rows), bool)
    new[1:] = (known[1:] != known[:-1]) | (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return known | (doc != doc[first]) | (own != own[first]) | (at != at[first])


def sentence_runs(docs: DataFrame, id_col: str, text_col: str, run: int, min_words: int) -> DataFrame:
    """One row (known, h1, h2, doc, own, at, till) for every run of sentences.

    A document is known by its id and the hash of its text, ``own``.
    Repeats among documents that are read together are ``known`` at once.  They
    carry their document in place of the hash, so a very common run spreads.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (False, h1, h2, doc, own, at, till)
                for doc, own, text in zip(batch["doc"], batch["own"], batch["text"])
                for h1, h2, at, till in _runs(sentences(text), run, min_words)
            ]
            if found:
                rows = pd.DataFrame(found, columns=[*ORDER, "till"]).sort_values(ORDER, ignore_index=True)
                rows["known"] = _repeats(rows)
                rows["h1"] = rows["h1"].where(~rows["known"], rows["own"])
                yield rows

    rows = docs.select(id_or_lowest(id_col).alias("doc"), F.xxhash64(text_col).alias("own"), text_bytes(text_col).alias("text"))
    return rows.mapInPandas(hashed, "known boolean, h1 long, h2 int, doc long, own long, at int, till int")


def _later_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of runs sorted by hash and place, those that are not the first of their hash."""
    first = None
    for batch in batches:
        if len(batch):
            rows = pd.concat([first, batch], ignore_index=True)
            later = _repeats(rows)
            first = rows[~later].tail(1) if not later.all() else first
            yield rows.loc[later, ["doc", "own", "at", "till"]]


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` without sentences inside non-first repeats; adds ``n_sentences`` and ``n_removed``.

    Null and empty texts have no sentences and come back empty.  Sentences are
    compared in lower case (A-Z) and with single blanks.  Rows with the same id and
    text count as one document, so all of them come back alike; rows that share only
    an id, or have none, are documents of their own.  All other columns stay.
    """
    runs = sentence_runs(docs, id_col, text_col, run, min_words)
    later = runs.repartition("h1").sortWithinPartitions(*ORDER).mapInPandas(_later_runs, "doc long, own long, at int, till int")
    doc, own, at, cut = (unused(docs, name) for name in ("_doc", "_own", "_at", "_cut"))
    covered = later.toDF(doc, own, "at", "till").groupBy(doc, own).agg(F.collect_set(F.struct("at", "till")).alias(at))

    @F.pandas_udf("text string, n_sentences long, n_removed long")
    def without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = [_without(*row) for row in zip(texts, runs)]
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    return (
        docs.withColumns({doc: id_or_lowest(id_col), own: F.xxhash64(text_col)})
        .join(covered, [doc, own], "left")
        .withColumn(cut, without(text_bytes(text_col), at))
        .withColumns({c: F.col(f"{cut}.{c}") for c in ("n_sentences", "n_removed")} | {text_col: F.col(f"{cut}.text")})
        .drop(doc, own, at, cut)
    )


def _without(text: bytes, runs: list | None) -> tuple[str, int, int]:
    parts = sentences(text)
    gone = set() if runs is None else {i for r in runs for i in range(r["at"], r["till"])}
    kept = [part for i, part in enumerate(parts) if i not in gone]
    return b"".join(kept).decode("utf-8", "replace"), len(parts), len(parts) - len(kept)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its remaining text and how many sentences were removed."""
    cleaned = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_sentences", "n_removed", "text")
