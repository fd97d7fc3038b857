"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the largest sequence.  Pieces are
dealt evenly to tasks; each task places them longest first into the open
sequence with the least room that fits, opens the cheapest length where none
does, and at last shrinks every sequence to the shortest length that holds
what is in it.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.tables import stored
from rowforge.llm.vocabulary import encoding, read_ranks
from rowforge.session import read_table

#: Permitted sequence lengths in tokens.
CAPACITIES = (512, 1024, 2048, 4096)
#: Cost of starting a sequence, in tokens.
SEQUENCE_COST = 16
#: Sequence length at which attention costs as much as all work that is linear in length.
EVEN_LENGTH = 16_384
#: Tokens that end each document.
END_TOKENS = 1
#: Pieces packed together by one task.
PIECES_PER_TASK = 50_000


def token_count(text: str | Column = "text", ranks_path: str | None = None) -> Column:
    """Number of tokens of a whole text under a byte-pair vocabulary; zero for null."""
    ranks = read_ranks(ranks_path)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoding(ranks).encode_ordinary
        for texts in batches:
            yield pd.Series([len(encode(text or "")) for text in texts], dtype="int64")

    return counted(text)


def sequence_cost(size: int) -> float:
    """Relative cost of training on one sequence of ``size`` tokens."""
    return SEQUENCE_COST + size * (1 + size / EVEN_LENGTH)


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, int, int]]:
    """Place pieces of the given lengths; returns (bin, offset, capacity) of each.

    No piece may exceed the largest capacity.  Ties go to the earlier piece and
    the bin filled last, so equal input gives equal bins.
    """
    sizes = sorted(capacities)
    room = [[] for _ in range(sizes[-1] + 1)]  # open bins by what still fits
    rooms = 0  # bit r is set if room[r] has a bin
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    waiting = sum(lengths)
    placed, filled = [(0, 0)] * len(lengths), []
    for i in order:
        n = lengths[i]
        waiting -= n
        fits = rooms >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                rooms &= ~(1 << r)
        else:
            # Later pieces are no longer than this one; count on them to fill what they can.
            def price(size: int) -> tuple[float, int]:
                return sequence_cost(size) / max(1, n + min(size - n, waiting)), size

            r = min(sizes[bisect_left(sizes, n) :], key=price)
            b = len(filled)
            filled.append(0)
        placed[i] = (b, filled[b])
        filled[b] += n
        room[r - n].append(b)
        rooms |= 1 << (r - n)
    return [(b, offset, sizes[bisect_left(sizes, filled[b])]) for b, offset in placed]


def pack_documents(
    docs: DataFrame, length: Column, id_col: str = "doc_id",
    capacities: Sequence[int] = CAPACITIES, pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Place whole documents, cut where they exceed the largest capacity, into sequences.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` and
    ``n_tokens`` of the piece within the document, and its place: ``bin_id``,
    ``capacity`` and ``bin_offset``.  ``length`` gives a document's tokens; a
    null or negative length counts as zero, and such a document still takes one
    empty piece.  Repeated rows are packed as often as they occur.
    """
    most = max(capacities)
    sized = stored(docs.select(F.col(id_col), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("n")), "lengths")
    pieces = F.greatest(F.ceil(F.col("n") / most), F.lit(1)).cast("long")
    cut = (
        sized.select(id_col, "n", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"))
        .withColumn("start", F.col("piece") * most)
        .withColumn("n_tokens", F.least(F.col("n") - F.col("start"), F.lit(most)))
        .drop("n")
    )
    n_tasks = max(1, math.ceil(cut.count() / pieces_per_task))
    schema = f"{cut.schema.simpleString()[7:-1]},task:int,bin:long,capacity:int,bin_offset:long"

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            places = pd.DataFrame(pack(rows["n_tokens"].tolist(), capacities), columns=["bin", "bin_offset", "capacity"])
            yield pd.concat([rows, places], axis=1)[[f.split(":")[0] for f in schema.split(",")]]

    dealt = cut.repartition(n_tasks).withColumn("task", F.spark_partition_id())
    bin_id = F.shiftleft(F.col("task").cast("long"), 32) + F.col("bin")
    return dealt.mapInPandas(placed, schema).select(
        id_col, "piece", "start", "n_tokens", bin_id.alias("bin_id"), "capacity", "bin_offset"
    )


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the token streams of all documents, each document with an end token."""
    return pack_documents(read_table(spark, tables_dir, "documents"), token_count() + END_TOKENS)
