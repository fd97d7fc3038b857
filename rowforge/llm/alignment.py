"""How the tokens of two tokenizers correspond over a whole corpus.

Both tokenizers cut the same bytes, so every stretch between two neighbouring
cuts lies in exactly one token of each: that is one link.  The first pass stores
the tokens of slices of documents and the different linked id pairs of each.  A
minimal perfect hash then gives every different pair its own place in a dense
vector; the slices' count vectors are summed in a tree.  The second pass aligns
the stored tokens again and looks the counts up, checking the key at each place.

Pairs are dealt over shards of bounded size, and questions to one shard over as
many tasks as they need, so no task holds all pairs or all slices.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.pieces import SPACE, read_model
from rowforge.llm.tables import stored
from rowforge.llm.vocabulary import encoding, read_ranks
from rowforge.session import read_table

#: Characters of text whose tokens are stored and aligned together.
SLICE_CHARS = 1_000_000
#: Different id pairs in one shard of the counts.
SHARD_PAIRS = 500_000
#: Pairs that one task looks up in a shard, and count vectors added in one task.
TASK_PAIRS = 2_000_000
FAN_IN = 16

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """A minimal perfect hash: ``n`` different keys get the places 0 to n - 1.

    On every level the keys left over are thrown into twice as many cells; those
    alone in their cell stay there, the others go on to the next level.  A key's
    place is the number of taken cells before its own.
    """

    def __init__(self, levels: Sequence[np.ndarray]):
        self.levels = [np.asarray(level, bool) for level in levels]
        self.before = [np.cumsum(level) - level for level in self.levels]
        self.starts = np.cumsum([0, *(int(level.sum()) for level in self.levels)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            cells = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            taken = np.bincount(cells, minlength=size) == 1
            levels.append(taken)
            keys = keys[~taken[cells]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key; a key that was never added gets -1 or another key's place."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, taken in enumerate(self.levels):
            cells = (_mixed(keys[left], level) % np.uint64(len(taken))).astype(np.int64)
            here = taken[cells]
            found[left[here]] = self.starts[level] + self.before[level][cells[here]]
            left = left[~here]
        return found

    def pack(self) -> list[bytes]:
        return [len(level).to_bytes(8, "little") + np.packbits(level).tobytes() for level in self.levels]

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> PerfectHash:
        bits = lambda p: np.unpackbits(np.frombuffer(p, np.uint8, offset=8), count=int.from_bytes(p[:8], "little"))
        return cls([bits(p) for p in packed])


class Tokenizers(NamedTuple):
    """Both tokenizers with the bytes of each of their tokens."""

    encode_a: Callable[[str], list[int]]
    encode_b: Callable[[list[str]], list[list[int]]]
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    marks: list[bytes]


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """The byte-level tokenizer of a rank file and the SentencePiece one of a model, built once a process."""
    a, b = encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_a = [a.decode_single_token_bytes(i) for i in range(a.n_vocab)]
    own = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(SPACE, " ").encode()
    bytes_b = [own(i) for i in range(b.get_piece_size())]
    marks = [b"%d%c" % (i, end) for i in range(len(bytes_a)) for end in b",|"]
    marks += [b"%d%c" % (i, end) for i in range(len(bytes_b)) for end in b",;"]
    sizes = lambda tokens: np.array([len(t) for t in tokens], np.int64)
    return Tokenizers(
        a.encode_ordinary, lambda texts: b.encode(texts, num_threads=1), bytes_a, bytes_b, sizes(bytes_a), sizes(bytes_b), marks
    )


def encode_both(texts: Sequence[str | None], tools: Tokenizers) -> tuple[list[list[int]], list[list[int]]]:
    """Token ids of every text with a space before it, by both tokenizers.

    A null or empty text has none, nor has one that either tokenizer alters.
    """
    full = [t or "" for t in texts]
    a, b = [tools.encode_a(" " + t) if t else [] for t in full], tools.encode_b(full)
    joined = lambda ids, table: b"".join(map(table.__getitem__, ids))
    for i, text in enumerate(full):
        want = f" {text}".encode()
        if not text or joined(a[i], tools.bytes_a) != want or joined(b[i], tools.bytes_b) != want:
            a[i], b[i] = [], []
    return a, b


class Aligned(NamedTuple):
    """Links (positions of the two tokens) and common cuts of two token rows over the same bytes."""

    left: np.ndarray
    right: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray


def align(a: np.ndarray, b: np.ndarray, tools: Tokenizers) -> Aligned:
    """Link the tokens whose bytes overlap; ``cuts`` mark the tokens that end where one of the other side ends."""
    ends_a, ends_b = np.cumsum(tools.sizes_a[a]), np.cumsum(tools.sizes_b[b])
    sides = np.zeros((int(ends_a[-1]) if len(ends_a) else 0) + 1, np.uint8)
    sides[ends_a] += 1
    sides[ends_b] += 2
    at = sides[sides > 0]
    in_a, in_b = at & 1, at >> 1
    return Aligned(np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, sides[ends_a] == 3, sides[ends_b] == 3)


def _per_document(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``flags`` between neighbouring ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends], prepend=0)


def group_digests(a: np.ndarray, b: np.ndarray, both: Aligned, ends: np.ndarray, tools: Tokenizers) -> list[str]:
    """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2,b3``; a document without tokens has an empty one.

    ``ends`` counts the tokens of both sides up to the end of each document.
    """
    group_a, group_b = (np.cumsum(cuts) - cuts for cuts in (both.cuts_a, both.cuts_b))
    until_a, until_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + (until_b - np.bincount(group_b))[group_a]] = 2 * a.astype(np.int64) + both.cuts_a
    written[np.arange(len(b)) + until_a[group_b]] = 2 * (b.astype(np.int64) + len(tools.bytes_a)) + both.cuts_b
    starts = np.concatenate([[0], ends[:-1]])
    texts = (b"".join(map(tools.marks.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(starts, ends))
    return [hashlib.sha256(text).hexdigest() if text else "" for text in texts]


def _longs(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _encode_slices(ranks: bytes, model: bytes, slice_chars: int):
    """Rows (slice, ids, n_a, n_b, a, b, keys, times): the tokens of some documents and their different linked pairs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers(ranks, model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            part = np.cumsum([len(t or "") for t in texts]) // slice_chars
            cuts = [0, *(np.nonzero(np.diff(part))[0] + 1), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                sides = encode_both(texts[start:end], tools)
                counts = [np.array([len(ids) for ids in side], np.int64) for side in sides]
                a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, counts))
                both = align(a, b, tools)
                keys, times = np.unique(a[both.left] * len(tools.bytes_b) + b[both.right], return_counts=True)
                small = (ids.astype(np.min_scalar_type(len(t))) for ids, t in ((a, tools.bytes_a), (b, tools.bytes_b)))
                zipped = [zstandard.compress(x.tobytes(), 1) for x in (*counts, *small)]
                packed = (*zipped, keys.tobytes(), times.tobytes())
                ids = pa.array([batch.column(0).slice(start, end - start).to_pylist()], pa.list_(batch.column(0).type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), ids, *(pa.array([x], pa.binary()) for x in packed)], names=_SLICE
                )

    return encode


_SLICE = ["slice", "ids", "n_a", "n_b", "a", "b", "keys", "times"]


def encoded_slices(docs: DataFrame, id_col: str, text_col: str, ranks: bytes, model: bytes, slice_chars: int) -> DataFrame:
    """Store the tokens of all documents, some documents to a row."""
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"slice string, ids array<{id_type}>, " + ", ".join(f"{name} binary" for name in _SLICE[2:])
    encoded = docs.select(id_col, text_col).mapInArrow(_encode_slices(ranks, model, slice_chars), schema)
    return stored(encoded, "token-slices")


def _deal(n_shards: int):
    """Split the pairs of every slice over the shards."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, keys, times in zip(batch["slice"], map(_longs, batch["keys"]), map(_longs, batch["times"])):
                shard = _shard(keys, n_shards)
                own = [np.nonzero(shard == s)[0] for s in np.unique(shard)]
                yield pd.DataFrame({
                    "shard": [int(shard[at[0]]) for at in own], "slice": name,
                    "keys": [keys[at].tobytes() for at in own], "times": [times[at].tobytes() for at in own],
                })

    return deal


def _shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (_mixed(keys, -1) % np.uint64(n_shards)).astype(np.int32)


def _hashed(rows: pd.DataFrame) -> pd.DataFrame:
    """The perfect hash of a shard's pairs, and the pairs in the order of their places."""
    keys = rows["key"].to_numpy(np.int64)
    perfect = PerfectHash.of(keys)
    placed = np.empty_like(keys)
    placed[perfect.places(keys)] = keys
    return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "levels": [perfect.pack()], "placed": [placed.tobytes()]})


def _counted(asked: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
    """Add the counts of some slices into one vector over a shard's places."""
    shard = shards.iloc[0]
    perfect, placed = PerfectHash.unpack(shard["levels"]), _longs(shard["placed"])
    counts = np.zeros(len(placed), np.int64)
    for keys, times in zip(map(_longs, asked["keys"]), map(_longs, asked["times"])):
        places = perfect.places(keys)
        known = placed[places] == keys
        counts[places[known]] += times[known]  # a slice names a pair once
    return pd.DataFrame({"shard": [int(shard["shard"])], "part": [int(shard["part"])], "counts": [counts.tobytes()]})


def _added(vectors: pd.DataFrame) -> pd.DataFrame:
    first = vectors.iloc[0]
    total = sum(map(_longs, vectors["counts"]))
    return pd.DataFrame({"shard": [int(first["shard"])], "part": [int(first["part"]) // FAN_IN], "counts": [total.tobytes()]})


def _answered(asked: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
    """The corpus counts of the pairs that some slices ask for."""
    shard = shards.iloc[0]
    perfect, placed, counts = PerfectHash.unpack(shard["levels"]), _longs(shard["placed"]), _longs(shard["counts"])
    answers = []
    for keys in map(_longs, asked["keys"]):
        places = perfect.places(keys)
        answers.append(np.where(placed[places] == keys, counts[places], 0).tobytes())
    return pd.DataFrame({"slice": asked["slice"], "keys": asked["keys"], "counts": answers})


def _best_counts(n_pieces: int):
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most = np.zeros(n_pieces, np.int64)
        for batch in batches:
            for placed, counts in zip(map(_longs, batch["placed"]), map(_longs, batch["counts"])):
                np.maximum.at(most, placed % n_pieces, counts)
        yield pd.DataFrame({"piece": np.nonzero(most)[0], "most": most[most > 0]})

    return best


def _measured(ranks: bytes, model: bytes, most: np.ndarray, names: list[str]):
    """Align the tokens of a slice again and sum up its documents with the corpus counts at hand."""

    def measure(slices: pa.Table, answers: pa.Table) -> pa.Table:
        tools = tokenizers(ranks, model)
        take = lambda name, dtype: np.frombuffer(zstandard.decompress(slices[name][0].as_py()), dtype)
        n_a, n_b = take("n_a", np.int64), take("n_b", np.int64)
        a = take("a", np.min_scalar_type(len(tools.bytes_a))).astype(np.int64)
        b = take("b", np.min_scalar_type(len(tools.bytes_b))).astype(np.int64)
        both, ends_a, ends_b = align(a, b, tools), np.cumsum(n_a), np.cumsum(n_b)
        every = lambda name: np.concatenate([np.zeros(0, np.int64), *(_longs(x) for x in answers[name].to_pylist())])
        keys, counts = every("keys"), every("counts")
        order = np.argsort(keys)
        pieces = b[both.right]
        count = counts[order][np.searchsorted(keys[order], a[both.left] * len(tools.bytes_b) + pieces)]
        link_ends = np.searchsorted(both.right, ends_b)  # links are in the order of their tokens
        columns = [
            n_a, n_b, _per_document(both.cuts_a, ends_a), np.diff(link_ends, prepend=0),
            _per_document(count == most[pieces], link_ends), _per_document(count, link_ends),
            group_digests(a, b, both, ends_a + ends_b, tools),
        ]
        ids = slices["ids"].combine_chunks().flatten()
        return pa.Table.from_arrays([ids, *map(pa.array, columns)], names=names)

    return measure


def pair_counts(slices: DataFrame, n_shards: int, n_parts: int, keys: DataFrame) -> DataFrame:
    """Rows (shard, levels, placed, counts): a perfect hash of the pairs and how many links hold each."""
    shard_column = F.pandas_udf(lambda column: pd.Series(_shard(column.to_numpy(), n_shards)), "int")
    hashes = stored(
        keys.withColumn("shard", shard_column("key")).groupBy("shard")
        .applyInPandas(_hashed, "shard int, levels array<binary>, placed binary"), "pair-hashes",
    )
    vectors = (
        _asked(slices, n_shards, n_parts).groupBy("shard", "part").cogroup(_for_parts(hashes, n_parts).groupBy("shard", "part"))
        .applyInPandas(_counted, "shard int, part int, counts binary")
    )
    while n_parts > 1:
        vectors = vectors.groupBy("shard", F.floor(F.col("part") / FAN_IN)).applyInPandas(_added, vectors.schema)
        n_parts = -(-n_parts // FAN_IN)
    return stored(hashes.join(vectors.drop("part"), "shard"), "pair-counts")


def _for_parts(shards: DataFrame, n_parts: int) -> DataFrame:
    return shards.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))


def _asked(slices: DataFrame, n_shards: int, n_parts: int) -> DataFrame:
    """What every slice asks of every shard, dealt over ``n_parts`` tasks a shard."""
    dealt = slices.select("slice", "keys", "times").mapInPandas(
        _deal(n_shards), "shard int, slice string, keys binary, times binary"
    )
    return dealt.withColumn("part", F.pmod(F.xxhash64("slice"), F.lit(n_parts)).cast("int"))


def _different(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for keys in map(_longs, batch["keys"]):
            yield pd.DataFrame({"key": keys})


def aligned_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None,
    model_path: str | None = None, slice_chars: int = SLICE_CHARS, shard_pairs: int = SHARD_PAIRS, task_pairs: int = TASK_PAIRS,
) -> DataFrame:
    """How the tokens of both tokenizers correspond in every document, measured against the whole corpus.

    Returns per row of ``docs`` its id and: the tokens of each side (``n_a``,
    ``n_b``), the groups that common cuts form (``n_groups``), the pairs of tokens
    whose bytes overlap (``n_links``), the links whose id pair is the commonest of
    its second id in the corpus (``n_best``, ties included), the corpus counts of all
    links added up (``count_sum``) and a digest of the groups (``groups_sha256``).

    A null or empty text, and one that a tokenizer alters, has zeros and an empty
    digest.  Repeated rows count each and come back each; a null id stays null.
    Other columns are neither read nor returned.  An empty table gives an empty result.
    """
    ranks, model = read_ranks(ranks_path), read_model(model_path)
    n_pieces = len(tokenizers(ranks, model).bytes_b)
    slices = encoded_slices(docs, id_col, text_col, ranks, model, slice_chars)
    keys = stored(slices.select("keys").mapInPandas(_different, "key long").distinct(), "pairs")
    asked_pairs = (slices.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    n_shards = keys.count() // shard_pairs + 1
    n_parts = asked_pairs // n_shards // task_pairs + 1
    counts = pair_counts(slices, n_shards, n_parts, keys)
    # One number for each id of the second vocabulary.
    best = counts.select("placed", "counts").mapInPandas(_best_counts(n_pieces), "piece long, most long")
    most = np.zeros(n_pieces, np.int64)
    for piece, count in best.groupBy("piece").agg(F.max("most")).collect():
        most[piece] = count
    answers = (
        _asked(slices, n_shards, n_parts).drop("times").groupBy("shard", "part")
        .cogroup(_for_parts(counts, n_parts).groupBy("shard", "part"))
        .applyInPandas(_answered, "slice string, keys binary, counts binary")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, " + ", ".join(f"{name} long" for name in COUNTS) + ", groups_sha256 string"
    tokens = slices.drop("keys", "times")
    measure = _measured(ranks, model, most, [id_col, *COUNTS, "groups_sha256"])
    return tokens.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(measure, schema)


def documents_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token correspondence of every document between the two public vocabularies."""
    return aligned_documents(read_table(spark, tables_dir, "documents"))
