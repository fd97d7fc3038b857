"""SentencePiece encoding and decoding in batches of words.

All different words of a batch are segmented together: words of equal length
form a matrix, and one column after another every word takes its next step.
Substring hashes are looked up among the sorted hashes of the pieces, and each
word keeps, for every position, the piece that ends there (its backpointer).

The models handled here merge pieces by rank.  A segmentation is the one that
merging gives exactly if every two neighbouring pieces would also stay apart on
their own, so a step is allowed where that holds; at most one piece is allowed to
end at each position, and shorter ones are tried first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.tables import stored
from rowforge.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words longer than this are first cut where no piece could reach across.
LONG_WORD = 24
#: Characters segmented together, and different words that a process remembers.
SLICE_CHARS = 2_000_000
KNOWN_WORDS = 350_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CACHE_BITS = 20


def read_model(path: str | None = None) -> bytes:
    """Contents of a model file (under 1 MB); by default the one in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def _lay(order: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` named in ``order`` end to end, and where each begins and ends."""
    n = counts[order]
    ends = np.concatenate([[0], np.cumsum(n)])
    return ids[np.repeat(starts[order] - ends[:-1], n) + np.arange(ends[-1])], ends


class PieceTable:
    """The pieces of a rank-merging SentencePiece model, ready for batched segmentation."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = len(source)
        names = [source.id_to_piece(i) for i in range(n)]
        self.byte_ids = {}
        self.texts = [b""] * n  # what each id decodes to
        ranks: dict[str, float] = {}
        ids: dict[str, int] = {}
        for i, name in enumerate(names):
            if source.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                self.texts[i] = bytes([int(name[3:5], 16)])
            elif not (source.is_control(i) or source.is_unknown(i)):
                ranks[name], ids[name] = -source.get_score(i), i
                self.texts[i] = name.replace(SPACE, " ").encode()
        if len(self.byte_ids) != 256 or any(SPACE in name.lstrip(SPACE) for name in ids):
            raise ValueError("the model must have byte pieces, and no piece with a space inside")
        self.left, self.right = np.full(n + 1, -1), np.full(n + 1, -1)
        self.rank, self.formed = np.full(n + 1, np.inf), np.full(n + 1, -np.inf)
        self.sizes, self.hashes = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.uint64)
        self.unknown = n  # stands for a character that no piece has
        usable = []
        for name in sorted(ids, key=len):
            i = ids[name]
            halves = _last_merge(name, ranks)
            if halves is None:
                continue
            self.rank[i] = ranks[name]
            if len(name) > 1:
                a, b = ids[halves[0]], ids[halves[1]]
                self.left[i], self.right[i] = a, b
                self.formed[i] = max(self.rank[i], self.formed[a], self.formed[b])
            self.sizes[i], self.hashes[i] = len(name), self._prefixes(_points(name)[None, :])[0, -1]
            usable.append(i)
        self.longest = int(self.sizes.max())
        self.powers = np.array([pow(int(_BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        order = np.argsort(self.hashes[usable])
        self.keys, self.ids = self.hashes[usable][order], np.array(usable)[order]
        inside = [_points(name) for name in ids if len(name) > 1]
        self.bigrams = np.unique(np.concatenate([p[:-1] << np.uint64(32) | p[1:] for p in inside]))
        self.cache = np.full((2, 1 << _CACHE_BITS), -1, np.int64)
        self._forget_words()

    @staticmethod
    def _prefixes(points: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of each row; a substring's hash follows from two of them."""
        found = np.zeros((len(points), points.shape[1] + 1), np.uint64)
        for j in range(points.shape[1]):
            found[:, j + 1] = found[:, j] * _BASE + points[:, j]
        return found

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ids[at], -1)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` as they are when they stand side by side."""
        pairs = a * (self.unknown + 1) + b
        slots = (pairs.astype(np.uint64) * _BASE >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        known = self.cache[0, slots] == pairs
        result = self.cache[1, slots] == 1
        new = np.flatnonzero(~known)
        if len(new):
            result[new] = self._apart(a[new], b[new])
            # Both rows of a slot must come from one pair, so each slot is written once.
            _, first = np.unique(slots[new], return_index=True)
            self.cache[:, slots[new[first]]] = pairs[new[first]], result[new[first]]
        return result

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges on both sides of the border, latest first, looking for one across it that came earlier."""
        result = np.ones(len(a), bool)
        at = np.flatnonzero((a != self.unknown) & (b != self.unknown))
        a, b = a[at], b[at]
        until, right_next = np.full(len(at), np.inf), np.zeros(len(at), bool)
        while len(at):
            joined = self._look_up(self.hashes[a] * self.powers[np.minimum(self.sizes[b], self.longest)] + self.hashes[b])
            rank = np.where(joined >= 0, self.rank[joined], np.inf)
            # Of equal ranks the leftmost pair merges first.
            merges = (rank < until) | (rank == until) & right_next & (rank < np.inf)
            result[at[merges]] = False
            more = ~merges & ((self.left[a] >= 0) | (self.left[b] >= 0))
            at, a, b = at[more], a[more], b[more]
            right_next = (self.left[b] >= 0) & (self.formed[b] >= self.formed[a])
            until = np.where(right_next, self.formed[b], self.formed[a])
            a, b = np.where(right_next, a, self.right[a]), np.where(right_next, self.left[b], b)
        return result

    def _segment(self, points: np.ndarray) -> np.ndarray:
        """Backpointers of equally long words: the piece that ends at each position."""
        n, length = points.shape
        prefixes = self._prefixes(points)
        last = np.full((n, length + 1), -1)
        for end in range(1, length + 1):
            open_ = np.arange(n)
            for size in range(1, min(end, self.longest) + 1):
                start = end - size
                piece = self._look_up(prefixes[open_, end] - prefixes[open_, start] * self.powers[size])
                if size == 1:
                    piece[piece < 0] = self.unknown
                fits = np.flatnonzero(piece >= 0)
                if start:
                    before = last[open_[fits], start]
                    fits = fits[before >= 0]
                    fits = fits[self.apart(last[open_[fits], start], piece[fits])]
                last[open_[fits], end] = piece[fits]
                open_ = np.delete(open_, fits)
                if not len(open_):
                    break
        return last

    def _cut_long(self, word: str) -> list[str]:
        if len(word) <= LONG_WORD:
            return [word]
        points = _points(word)
        pairs = points[:-1] << np.uint64(32) | points[1:]
        at = np.minimum(np.searchsorted(self.bigrams, pairs), len(self.bigrams) - 1)
        cuts = np.flatnonzero(self.bigrams[at] != pairs) + 1
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    @staticmethod
    def _words(text: str) -> list[str]:
        """Cut a text before every run of spaces; pieces never reach across."""
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", " " + SPACE)).split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; see :meth:`encode_slices`."""
        return [ids for found in self.encode_slices(texts) for ids in found]

    def encode_slices(self, texts: Sequence[str]) -> Iterator[list[np.ndarray]]:
        """Piece ids of the texts, in slices of about SLICE_CHARS characters.

        Words stay known from one slice to the next until there are too many.
        """
        waiting, chars = [], 0
        for text in texts:
            if waiting and chars + len(text) > SLICE_CHARS:
                yield self._encode_slice(waiting)
                waiting, chars = [], 0
            waiting.append(text)
            chars += len(text)
        if waiting:
            yield self._encode_slice(waiting)

    def _forget_words(self) -> None:
        self.index, self.known = _Numbers(), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_slice(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.index) > KNOWN_WORDS:
            self._forget_words()
        index, before = self.index, len(self.index)
        rows = [np.array([index[word] for word in self._words(text)], np.int64) for text in texts]
        self._learn(list(islice(index, before, None)))
        laid, ends = _lay(np.concatenate(rows), self.known, self.starts, self.counts)
        return np.split(laid, ends[np.cumsum([len(row) for row in rows])][:-1])

    def _learn(self, words: list[str]) -> None:
        """Segment new words and add their pieces to the known ones."""
        parts = [self._cut_long(word) for word in words]
        ids, starts, counts = self._encode_parts([part for cut in parts for part in cut])
        laid, ends = _lay(np.arange(len(starts)), ids, starts, counts)
        ends = ends[np.concatenate([[0], np.cumsum([len(cut) for cut in parts], dtype=np.int64)])]
        self.starts = np.concatenate([self.starts, ends[:-1] + len(self.known)])
        self.counts = np.concatenate([self.counts, np.diff(ends)])
        self.known = np.concatenate([self.known, laid])

    def _encode_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of words in one array, with the start and the number of each word's."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        found, total = [np.zeros(0, np.int32)], 0
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for members in by_length.values():
            order, ids, sizes = self._encode_equal([words[i] for i in members])
            members = np.array(members)[order]
            starts[members], counts[members] = total + np.cumsum(sizes) - sizes, sizes
            found.append(ids)
            total += len(ids)
        return np.concatenate(found), starts, counts

    def _encode_equal(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of equally long words, their piece ids end to end, and how many each has."""
        points = _points("".join(words)).reshape(len(words), -1)
        last, at = self._segment(points), np.full(len(words), points.shape[1])
        steps, every = [], np.arange(len(words))
        while at.any():
            piece = np.where(at > 0, last[every, at], -1)
            steps.append(piece)
            at = at - np.where(piece == self.unknown, 1, self.sizes[piece]) * (at > 0)
        pieces = np.array(steps[::-1]).T
        strange = (pieces == self.unknown).any(axis=1)
        plain, odd = pieces[~strange], np.flatnonzero(strange)
        ids = [plain[plain >= 0].astype(np.int32)]
        ids += [self._with_bytes(words[i], pieces[i][pieces[i] >= 0]) for i in odd]
        counts = np.concatenate([(plain >= 0).sum(axis=1), np.array([len(row) for row in ids[1:]], np.int64)])
        return np.concatenate([np.flatnonzero(~strange), odd]), np.concatenate(ids), counts

    def _with_bytes(self, word: str, row: np.ndarray) -> np.ndarray:
        """Replace characters that no piece has by the pieces of their bytes."""
        at, result = 0, []
        for piece in row.tolist():
            if piece == self.unknown:
                result += [self.byte_ids[byte] for byte in word[at].encode("utf-8", "surrogatepass")]
                at += 1
            else:
                result.append(piece)
                at += self.sizes[piece]
        return np.array(result, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _last_merge(name: str, ranks: dict[str, float]) -> tuple[str, str] | None:
    """The two parts from which merging makes a piece; None if merging never makes it."""
    parts = list(name)
    halves = ("", name)
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == np.inf:
            return None
        halves = parts[i], parts[i + 1]
        parts[i : i + 2] = ["".join(halves)]
    return halves


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The table of a model, built once in each Python process."""
    return PieceTable(model)


def encode_pieces(text: str | Column = "text", model_path: str | None = None) -> Column:
    """Piece ids (array of int) of a whole text, as the SentencePiece library gives them; none for null or empty."""
    model = read_model(model_path)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(model)
        for texts in batches:
            for found in table.encode_slices(texts.fillna("")):
                yield pd.Series(found, dtype=object)

    return encoded(text)


def decode_pieces(ids: str | Column, model_path: str | None = None) -> Column:
    """The text of an array of piece ids; null for null."""
    model = read_model(model_path)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(model)
        for rows in batches:
            yield pd.Series([None if row is None else table.decode(row) for row in rows], dtype=object)

    return decoded(ids)


def documents_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    # Stored in between, so that encoding and decoding do not hold memory at the same time.
    encoded = stored(docs.select("doc_id", encode_pieces().alias("piece_ids"), F.xxhash64(text).alias("mark")), "piece-ids")
    same = F.xxhash64(decode_pieces("piece_ids")) == F.col("mark")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("round_trip"))
