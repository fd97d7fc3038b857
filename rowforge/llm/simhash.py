"""SimHash fingerprints and near-duplicate groups by tiled exact comparison.

Fingerprints that differ in at most ``radius`` bits agree fully on at least
one of ``radius + 1`` bit bands, so equal bands bring every such pair into one
bucket.  Buckets are sorted by population count and compared in tiles with
exclusive-or and bit counts; tile pairs whose population counts lie further
apart than the radius cannot hold a link and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.components import component_roots, join_labels
from rowforge.llm.tables import id_or_lowest, stored, text_bytes, unused
from rowforge.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints compared at once on either side of a tile pair.
TILE = 512
#: Banded fingerprints that one task compares; larger buckets span several tasks.
ROWS_PER_TASK = 200_000

_LINKS = "a long, b long, band int, value long, part int, low int, high int, tile binary"


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of lower-cased (A-Z) word shingles, as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingle hashes (XXH64, seed
    42), repeats included.  A text shorter than a shingle is hashed whole; one
    without words has fingerprint zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536]
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str | Column = "text", words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint` over whole texts."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(text_bytes(text))


def _linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)


def _compare_sorted(radius: int, tile: int):
    """Compare the tiles within a task; pass on tiles of buckets that reach past it."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        prints = rows["fp"].to_numpy(np.int64).view(np.uint64)
        bucket = rows["band"].to_numpy(np.int64) << 48 | rows["value"].to_numpy(np.int64)
        ones = rows["ones"].to_numpy(np.int64)
        cuts = range(0, len(rows), tile)
        labels = np.arange(len(rows))
        for i in cuts:
            last = min(i + tile, len(rows)) - 1
            for j in range(i, len(rows), tile):
                if bucket[j] > bucket[last]:
                    break
                inside = bucket[i] == bucket[min(j + tile, len(rows)) - 1]
                if inside and ones[j] - ones[last] > radius:
                    break
                a, b = _linked(prints[i : i + tile], prints[j : j + tile], radius)
                join_labels(labels, a + i, b + j)
        fp = rows["fp"].to_numpy()
        moved = np.nonzero(labels != np.arange(len(rows)))[0]
        yield pd.DataFrame({"a": fp[moved], "b": fp[labels[moved]]}).reindex(columns=_names())
        part = int(rows["part"].iloc[0])
        for edge in {int(bucket[0]), int(bucket[-1])}:
            at = np.nonzero(bucket == edge)[0]
            for i in range(at[0], at[-1] + 1, tile):
                j = min(i + tile, at[-1] + 1)
                yield pd.DataFrame(
                    {
                        "band": [edge >> 48], "value": [edge & (1 << 48) - 1], "part": [part],
                        "low": [ones[i]], "high": [ones[j - 1]], "tile": [prints[i:j].tobytes()],
                    }
                ).reindex(columns=_names())

    return compare


def _names() -> list[str]:
    return [c.split()[0] for c in _LINKS.split(", ")]


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["tile"], batch["other"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                a, b = _linked(left, right, radius)
                both, labels = np.concatenate([left, right]), np.arange(len(left) + len(right))
                join_labels(labels, a, b + len(left))
                moved = np.nonzero(labels != np.arange(len(labels)))[0]
                yield pd.DataFrame(
                    {"a": both[moved].view(np.int64), "b": both[labels[moved]].view(np.int64)}
                )

    return compare


def fingerprint_links(
    prints: DataFrame, radius: int = MAX_BITS, tile: int = TILE, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct fingerprint ``fp``.  Links form a
    spanning forest per compared block: every pair within the radius is
    connected, though not every such pair is listed.
    """
    bands, width = radius + 1, 64 // (radius + 1)
    value = [
        F.shiftrightunsigned("fp", i * width).bitwiseAND((1 << min(width, 48)) - 1)
        for i in range(bands)
    ]
    banded = prints.select(
        "fp",
        F.bit_count("fp").alias("ones"),
        F.posexplode(F.array(*value)).alias("band", "value"),
    )
    n_tasks = max(prints.sparkSession.sparkContext.defaultParallelism, prints.count() * bands // rows_per_task + 1)
    order = ["band", "value", "ones", "fp"]
    dealt = banded.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)
    found = stored(
        dealt.withColumn("part", F.spark_partition_id()).mapInPandas(_compare_sorted(radius, tile), _LINKS),
        "tiles",
    )
    # Tiles of one bucket that lie in different tasks meet here.
    tiles = found.where("tile is not null").select("band", "value", "part", "low", "high", "tile")
    others = tiles.toDF("band", "value", "part2", "low2", "high2", "other")
    near = F.greatest(F.col("low2") - F.col("high"), F.col("low") - F.col("high2")) <= radius
    across = (
        tiles.join(others, ["band", "value"])
        .where((F.col("part") < F.col("part2")) & near)
        .select("tile", "other")
        .mapInPandas(_compare_tiles(radius), "a long, b long")
    )
    return found.where("a is not null").select("a", "b").union(across)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
) -> DataFrame:
    """Return (id, fingerprint long, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links.  Null and
    empty texts have fingerprint zero and are linked like any other.  Repeated
    rows come back repeated; a null id stays null and names a component only
    if no row in it has an id (component_id is then null).
    """
    prints = stored(
        docs.select(F.col(id_col).alias(id_col), fingerprint_column(text_col, words).alias("fp")), "fingerprints"
    )
    distinct = stored(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    rooted = _rooted(distinct, radius)
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(names, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select(id_col, F.col("fp").alias("fingerprint"), "component_id")


def _rooted(distinct: DataFrame, radius: int) -> DataFrame:
    """Add ``root``, one fingerprint that names the component, to rows with distinct fingerprints ``fp``."""
    roots = component_roots(fingerprint_links(distinct.select("fp"), radius))
    return distinct.join(roots.toDF("fp", "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, all columns unchanged.

    A row goes only if its own text is a near copy of one that stays, whatever
    other rows share its id.  Rows without an id stay only in groups where no
    row has one.  Of rows with the same id and group one stays.
    """
    # A row is known by its id and its text; equal pairs have equal fingerprints.
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text.alias("text"))
    prints = stored(docs.select(key.alias("key"), fingerprint_column(text_col, words).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("key").alias("least")), "distinct-fingerprints")
    rooted = _rooted(distinct, radius)
    first = rooted.groupBy("root").agg(F.min("least").alias("first"))
    labels = rooted.join(first, "root").select("fp", "first")
    losers = prints.join(labels, "fp").where(F.col("key") != F.col("first"))
    copy, lost_id, lost_text = (unused(docs, name) for name in ("_copy", "_id", "_text"))
    lost = losers.select(id_or_lowest("key.id").alias(lost_id), F.col("key.text").alias(lost_text)).distinct()
    own = (id_or_lowest(id_col) == F.col(lost_id)) & (F.col(copy) == F.col(lost_text))
    left = docs.withColumn(copy, text).join(lost, own, "left_anti")
    return left.dropDuplicates([id_col, copy]).drop(copy)


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
