"""Reversible line de-duplication with sharded cuckoo filters over exact counts.

An index remembers which documents hold which line.  Its exact part is a table
of references (line key, document) from which counts follow, so documents can
be added and taken out again.  Each change stores only the references that came or
went; they are merged into the table when they have outgrown it.  Lines held by enough
documents are *repeated*;
each shard keeps their keys, counts and last documents, and a cuckoo filter of
the keys.  Cleaning documents asks the filter first and the exact table only
for the few lines that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.tables import id_or_lowest, stored, text_bytes, unused
from rowforge.session import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Repeated lines that a shard is sized for.
SHARD_LINES = 20_000
#: Parts into which the lookups of one shard are dealt, so that a very common line spreads.
SLICES = 16

_BLANKS = b" \t\n\v\f\r"
_SLOTS = 4
_SHARD = "shard int, filter binary, keys binary, counts binary, keepers binary"


class CuckooFilter:
    """Approximate set of 64-bit hashes with deletion: 16-bit marks, four to a bucket.

    A member is always found; a stranger is found with a chance of about
    8 / 65535.  The same hash may be added several times.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter holding ``hashes``, at most about half full."""
        size = 1 << max(1, int(len(hashes) * 2 / _SLOTS).bit_length())
        while True:
            made = cls(np.zeros((size, _SLOTS), np.uint16))
            if made.add(hashes):
                return made
            size *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        spread = mark.astype(np.uint64) * np.uint64(0x5BD1E995)
        return (bucket ^ spread) & np.uint64(len(self.table) - 1)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (hashes >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        first = hashes & np.uint64(len(self.table) - 1)
        return mark, first, self._other(first, mark)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hashes)
        wanted = mark[:, None]
        return (self.table[first] == wanted).any(1) | (self.table[second] == wanted).any(1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add hashes; false if the table is too full, which calls for a larger one."""
        table = self.table
        for mark, first, second in zip(*self._places(hashes)):
            for bucket in (first, second):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    break
            else:
                bucket = second
                for kick in range(500):
                    slot = kick % _SLOTS
                    mark, table[bucket, slot] = table[bucket, slot], mark
                    bucket = self._other(bucket, mark)
                    free = np.flatnonzero(table[bucket] == 0)
                    if len(free):
                        table[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one copy of each hash; all of them must have been added."""
        for mark, first, second in zip(*self._places(hashes)):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which line, and the repeated lines by shard."""

    merged: DataFrame  # key binary, doc long: one row per line key and document
    shards: DataFrame  # shard int, filter, keys, counts, keepers (packed, sorted by key)
    n_shards: int
    min_documents: int
    min_chars: int
    shard_lines: int = SHARD_LINES
    changes: tuple[DataFrame, ...] = ()  # key, doc, step: 1 for a reference that came since, -1 for one that went

    @property
    def references(self) -> DataFrame:
        """The (key, doc) of all documents in the index."""
        return self.references_of()

    def references_of(self, wanted: DataFrame | None = None) -> DataFrame:
        """The (key, doc) that agree with a row of ``wanted`` in all of its columns."""
        chosen = lambda rows: rows if wanted is None else rows.join(wanted, wanted.columns, "left_semi")
        if not self.changes:
            return chosen(self.merged).select("key", "doc")
        steps = reduce(DataFrame.union, self.changes, self.merged.select("key", "doc", F.lit(1).alias("step")))
        held = chosen(steps).groupBy("key", "doc").agg(F.sum("step").alias("step"))
        return held.where("step > 0").select("key", "doc")


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Digest of a line without outer blanks and in lower case (A-Z); None for a short one."""
    key = line.strip(_BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Distinct (key, doc) of all lines long enough to be compared."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (key, doc)
                for doc, text in zip(batch["doc"], batch["text"])
                for key in {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
            ]
            yield pd.DataFrame(found, columns=["key", "doc"])

    rows = docs.select(id_or_lowest(id_col).alias("doc"), text_bytes(text_col).alias("text"))
    return rows.mapInPandas(keys, "key binary, doc long")


def _repeated(references: DataFrame, min_documents: int) -> DataFrame:
    counted = references.groupBy("key").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
    return counted.where(F.col("n") >= min_documents)


def _with_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    return rows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int"))


def _hashes(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view("<u8").reshape(-1, 2)[:, 0].copy()


def _keys(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(-1, 16).copy().view("V16").reshape(-1)


def _order(keys: np.ndarray) -> np.ndarray:
    """Sortable form of 16-byte keys: big-endian pairs compare like the bytes."""
    return np.ascontiguousarray(keys).view([("a", ">u8"), ("b", ">u8")]).reshape(-1)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in ``sorted_keys`` and whether each is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    high, low = sorted_keys["a"], sorted_keys["b"]
    wanted = _order(keys)
    at = np.searchsorted(high.astype(np.uint64), wanted["a"].astype(np.uint64))
    found = np.zeros(len(keys), bool)
    while True:  # step over keys that share their first half
        inside = at < len(high)
        here = np.minimum(at, len(high) - 1)
        same = inside & (high[here] == wanted["a"])
        found |= same & (low[here] == wanted["b"])
        on = same & ~found
        if not on.any():
            return here, found
        at = at + on


def _update_shard(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Apply changed counts to a shard; a count of null or zero removes the line."""
    keys, counts, keepers = np.zeros(0, "V16"), np.zeros(0, np.int64), np.zeros(0, np.int64)
    kept_filter = None
    if len(old):
        row = old.iloc[0]
        keys = np.frombuffer(row["keys"], "V16")
        counts, keepers = np.frombuffer(row["counts"], np.int64), np.frombuffer(row["keepers"], np.int64)
        kept_filter = CuckooFilter.from_bytes(row["filter"])
    if len(changes):
        changed, n = _keys(changes["key"]), changes["n"].fillna(0).to_numpy(np.int64)
        at, known = _find(_order(keys), changed)
        stays = np.ones(len(keys), bool)
        stays[at[known]] = False
        new = n > 0
        if kept_filter is not None:
            kept_filter.remove(_hashes(changed[known & ~new]))
            if not kept_filter.add(_hashes(changed[~known & new])):
                kept_filter = None
        keys = np.concatenate([keys[stays], changed[new]])
        counts = np.concatenate([counts[stays], n[new]])
        keepers = np.concatenate([keepers[stays], changes["keeper"].fillna(0).to_numpy(np.int64)[new]])
        order = np.argsort(_order(keys), order=("a", "b"))
        keys, counts, keepers = keys[order], counts[order], keepers[order]
    if kept_filter is None:
        kept_filter = CuckooFilter.of(_hashes(keys))
    return pd.DataFrame(
        {
            "shard": [int(key[0])], "filter": [kept_filter.to_bytes()], "keys": [keys.tobytes()],
            "counts": [counts.tobytes()], "keepers": [keepers.tobytes()],
        }
    )


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, shard_lines: int = SHARD_LINES,
) -> LineIndex:
    """Index the lines of ``docs``.

    Null texts hold one empty line and add nothing.  Rows that share an id
    (or lack one) count as one document.
    """
    references = stored(line_references(docs, id_col, text_col, min_chars).distinct(), "line-references")
    shards, n_shards = _sharded(references, min_documents, shard_lines)
    return LineIndex(references, shards, n_shards, min_documents, min_chars, shard_lines)


def _sharded(references: DataFrame, min_documents: int, shard_lines: int) -> tuple[DataFrame, int]:
    """The repeated lines in as many shards as they need."""
    repeated = stored(_repeated(references, min_documents), "repeated-lines")
    n_shards = repeated.count() // shard_lines + 1
    empty = repeated.sparkSession.createDataFrame([], _SHARD)
    return stored(_updated(empty, _with_shard(repeated, n_shards)), "line-shards"), n_shards


def _updated(shards: DataFrame, changes: DataFrame) -> DataFrame:
    return shards.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update_shard, _SHARD)


def _changed(index: LineIndex, references: DataFrame, step: int) -> LineIndex:
    """The index after ``references`` came (``step`` 1) or went (-1).

    Writes these references and the shards, which hold the repeated lines only.  When
    the changes outnumber the merged references, they are merged; when shards hold
    twice the lines they are meant for, the lines are dealt over more shards.
    """
    change = stored(references.select("key", "doc", F.lit(step).alias("step")), "line-changes")
    index = replace(index, changes=(*index.changes, change))
    if sum(part.count() for part in index.changes) > index.merged.count():
        index = replace(index, merged=stored(index.references, "line-references"), changes=())
    touched = change.select("key").distinct()
    counts = _repeated(index.references_of(touched), index.min_documents)
    news = _with_shard(touched.join(counts, "key", "left"), index.n_shards)
    shards, n_shards = stored(_updated(index.shards, news), "line-shards"), index.n_shards
    n_lines = (shards.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 16
    if n_lines > 2 * index.shard_lines * n_shards:
        shards, n_shards = _sharded(index.references, index.min_documents, index.shard_lines)
    return replace(index, shards=shards, n_shards=n_shards)


def add_documents(
    index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> LineIndex:
    """The index after ``docs`` arrived; adding a document again changes nothing."""
    new = stored(line_references(docs, id_col, text_col, index.min_chars).distinct(), "new-lines")
    return _changed(index, new.join(index.references_of(new), ["key", "doc"], "left_anti"), 1)


def remove_documents(index: LineIndex, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
    """The index as if the documents named in ``ids`` had never been added."""
    return _changed(index, index.references_of(ids.select(id_or_lowest(id_col).alias("doc")).distinct()), -1)


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come shard by shard, the shard's own row first; yields the lines that must go."""
    shard, members, keys, keepers = None, None, None, None
    for batch in batches:
        own = np.flatnonzero(batch["filter"].notna().to_numpy())
        for start, stop in zip([0, *own], [*own, len(batch)]):
            if start in own:
                row = batch.iloc[start]
                shard, members = row["shard"], CuckooFilter.from_bytes(row["filter"])
                keys = _order(np.frombuffer(row["keys"], "V16"))
                keepers = np.frombuffer(row["keepers"], np.int64)
                start += 1
            part = batch.iloc[start:stop]
            part = part[part["shard"] == shard]
            if not len(part):
                continue
            wanted = _keys(part["key"])
            maybe = members.contains(_hashes(wanted))
            part = part[maybe]
            at, found = _find(keys, wanted[maybe])
            goes = found.copy()
            goes[found] = keepers[at[found]] != part["doc"].to_numpy(np.int64)[found]
            yield part.loc[goes, ["doc", "key"]]


def repeated_lines_of(references: DataFrame, index: LineIndex, slices: int = SLICES) -> DataFrame:
    """The (doc, key) of ``references`` whose line is kept by another document."""
    asked = _with_shard(references, index.n_shards).withColumn("slice", F.pmod(F.xxhash64("doc"), F.lit(slices)))
    held = index.shards.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    rows = held.select("shard", "slice", "filter", "keys", "keepers").unionByName(
        asked.select("shard", "slice", "key", "doc"), allowMissingColumns=True
    )
    dealt = rows.repartition("shard", "slice").sortWithinPartitions("shard", "slice", F.col("filter").isNull())
    return dealt.mapInPandas(_look_up, "doc long, key binary")


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text", references: DataFrame | None = None,
) -> DataFrame:
    """``docs`` without the lines that the index says another document keeps.

    A repeated line stays only in the document with the largest id that holds
    it.  Adds ``n_lines`` (before) and ``n_dropped``; a null text counts as one
    empty line and comes back empty.  All other columns and rows stay.
    ``references`` are the distinct (key, doc) of ``docs``, if they are known already.
    """
    doc, own_gone, own_cut = (unused(docs, name) for name in ("_doc", "_gone", "_cut"))
    if references is None:
        references = line_references(docs, id_col, text_col, index.min_chars).distinct()
    gone = repeated_lines_of(references, index).groupBy("doc").agg(F.collect_list("key").alias(own_gone))
    min_chars = index.min_chars

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [_without(text, gone, min_chars) for text, gone in zip(texts, keys)]
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = without(F.when(F.col(own_gone).isNotNull(), text_bytes(text_col)), own_gone)
    return (
        docs.withColumn(doc, id_or_lowest(id_col))
        .join(gone.withColumnRenamed("doc", doc), doc, "left")
        .withColumn(own_cut, cut)
        .withColumn("n_lines", (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"))
        .withColumn("n_dropped", F.col(f"{own_cut}.n_dropped"))
        .withColumn(text_col, F.coalesce(f"{own_cut}.text", text))
        .drop(doc, own_gone, own_cut)
    )


def _without(text: bytes | None, gone: np.ndarray | None, min_chars: int) -> tuple[str | None, int]:
    """The text without the lines whose keys are in ``gone``, and how many those were."""
    if text is None:
        return None, 0
    gone, lines = {bytes(key) for key in gone}, text.split(b"\n")
    kept = [line for line in lines if line_key(line, min_chars) not in gone]
    return b"\n".join(kept).decode("utf-8", "replace"), len(lines) - len(kept)


def deduplicate_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Index ``docs`` and drop the lines that later documents repeat; see :func:`drop_repeated_lines`."""
    index = build_index(docs, id_col, text_col, min_documents, min_chars)
    return drop_repeated_lines(docs, index, id_col, text_col, index.references)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before, lines dropped and SHA-256 of the remaining text of every document."""
    cleaned = deduplicate_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
