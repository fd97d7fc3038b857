"""Nearest neighbours by a block matrix join over 8-bit codes.

Vectors are rounded to 8-bit codes with a scale each.  A tile of queries times
a block of candidates gives approximate products together with a bound on
their error; only pairs that may still belong to a query's best are computed
again from the original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.llm.tables import stored
from rowforge.session import read_table

NEIGHBOURS = 20
QUERY_ROWS = 1024
BLOCK_ROWS = 4096
#: Blocks of candidates and of queries that meet in one task at most, and the number
#: of tasks below which candidates are dealt more finely.
BLOCKS_PER_TASK = 64
QUERY_BLOCKS_PER_TASK = 16
MIN_TASKS = 48
#: Pairs recomputed at once in double precision.
PAIRS = 100_000

_BLOCK = "part int, dims int, number int, ids binary, vectors binary"


def usable(vector: str) -> Column:
    """Whether a vector can take part: not null or zero, and without null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows (id, vector) into blocks of at most ``rows`` vectors of equal length."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
        number = 0

        def block(dims: int, part: int) -> pd.DataFrame:
            ids, found = zip(*waiting.pop(dims))
            return pd.DataFrame(
                {
                    "part": [part], "dims": [dims], "number": [number],
                    "ids": [np.array(ids, np.int64).tobytes()], "vectors": [np.array(found, np.float32).tobytes()],
                }
            )

        part = 0
        for batch in batches:
            for part, i, vector in zip(batch["part"], batch["id"], batch["vector"]):
                same = waiting.setdefault(len(vector), [])
                same.append((i, vector))
                if len(same) == rows:
                    yield block(len(vector), part)
                    number += 1
        for dims in list(waiting):
            yield block(dims, part)
            number += 1

    return vectors.withColumn("part", F.spark_partition_id()).select("part", "id", "vector").mapInPandas(packed, _BLOCK)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes (held as float32 for the matrix product), scales, and lengths of the rounding errors."""
    scales = np.abs(vectors).max(axis=1).astype(np.float64) / 127
    codes = np.rint(vectors / scales[:, None])
    errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    return codes.astype(np.int8).astype(np.float32), scales, errors


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


class QueryTile:
    """The best candidates so far of a block of queries."""

    def __init__(self, ids: bytes, vectors: bytes, dims: int, k: int):
        self.ids, self.k = np.frombuffer(ids, np.int64), k
        self.vectors = np.frombuffer(vectors, np.float32).reshape(-1, dims).astype(np.float64)
        self.codes, self.scales, self.errors = quantised(self.vectors)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in self.ids]
        self.least = np.full(len(self.ids), -np.inf)  # no lower score can enter

    def meet(self, ids: bytes, vectors: bytes) -> None:
        """Take in a block of candidates."""
        ids = np.frombuffer(ids, np.int64)
        others = np.frombuffer(vectors, np.float32).reshape(len(ids), -1).astype(np.float64)
        codes, scales, errors = quantised(others)
        rounded = np.linalg.norm(codes, axis=1) * scales
        near = (self.codes @ codes.T) * self.scales[:, None] * scales[None, :]
        # |q.x - q'.x'| <= |q - q'| |x'| + |q| |x - x'|, and a little for float rounding.
        slack = self.errors[:, None] * rounded[None, :] + self.lengths[:, None] * errors[None, :]
        slack += 1e-6 * self.lengths[:, None] * (rounded + errors)[None, :]
        own = self.ids[:, None] == ids[None, :]
        low = np.where(own, -np.inf, near - slack)
        least = self.least
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(low, -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero((near + slack >= least[:, None]) & ~own)
        scores = np.empty(len(rows))
        for at in range(0, len(rows), PAIRS):
            part = slice(at, at + PAIRS)
            scores[part] = (self.vectors[rows[part]] * others[columns[part]]).sum(axis=1)
        cuts = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        for row in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[row], cuts[row + 1])
            all_scores = np.concatenate([self.best[row][0], scores[part]])
            all_ids = np.concatenate([self.best[row][1], ids[columns[part]]])
            top = _best(all_scores, all_ids, self.k)
            self.best[row] = all_scores[top], all_ids[top]
            if len(top) == self.k:
                self.least[row] = all_scores[top[-1]]

    def rows(self) -> pd.DataFrame:
        """One row (query_id, vec_id, score) for each of the best."""
        return pd.DataFrame(
            {
                "query_id": np.repeat(self.ids, [len(ids) for _, ids in self.best]),
                "vec_id": np.concatenate([ids for _, ids in self.best]),
                "score": np.concatenate([scores for scores, _ in self.best]),
            }
        )


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, tile = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if (row.grp, row.q_part, row.q_number) != now:
                    if tile:
                        yield tile.rows()
                    now = row.grp, row.q_part, row.q_number
                    tile = QueryTile(row.q_ids, row.q_vectors, row.dims, k)
                tile.meet(row.ids, row.vectors)
        if tile:
            yield tile.rows()

    return search


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Exact: every query meets every vector, in blocks.  Ties go to the smaller
    id.  A query does not find rows with its own id.  Rows with a null id or an
    unusable vector (see :func:`usable`) take no part, and only vectors of equal
    length meet.  Repeated rows count once.  If there are fewer than ``k``
    candidates, all are returned.
    """
    ready = lambda df: df.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")
    ).distinct()  # copies would take the places of other neighbours
    blocks = stored(_blocks(ready(vectors), BLOCK_ROWS), "vector-blocks")
    tiles = stored(_blocks(ready(queries), QUERY_ROWS), "query-blocks")
    n_blocks = max(blocks.count(), 1)
    rows = tiles.count() // QUERY_BLOCKS_PER_TASK + 1
    columns = max(n_blocks // BLOCKS_PER_TASK + 1, min(n_blocks, MIN_TASKS // rows))
    # Every cell of this grid is one task: some blocks of queries times some of candidates.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("part", "number"), F.lit(n)).cast("int")
    asked = tiles.select(
        "dims", dealt(rows).alias("row"), every(columns).alias("grp"), F.col("part").alias("q_part"),
        F.col("number").alias("q_number"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
    )
    offered = blocks.select("dims", every(rows).alias("row"), dealt(columns).alias("grp"), "ids", "vectors")
    cell, n_tasks = ["dims", "row", "grp"], 2 * rows * columns  # a given number of tasks is not merged for being small
    met = asked.repartition(n_tasks, *cell).hint("merge").join(offered.repartition(n_tasks, *cell), cell)
    found = met.mapInPandas(_search(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embeddings_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
