"""Token correspondence against a plain walk over both token rows, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rowforge.llm import alignment

# Made up for the test: special-token strings, signs that a tokenizer alters, and letters cut into bytes.
TEXTS = [
    None, "", " ", "\n\n\t x", "a", "Plain words, repeated words, plain words.", "Plain words, repeated words, plain words.",
    "<|endoftext|> and <s> are text here", "a ▁ sign that stands for a space", "Größe čaj 你好 🙂🙂", "nul \x00 inside",
    "x" * 3000, "word " * 2000, "Über den  Wolken\r\n", "don't we'll 12345 67,8",
]


def tokens():
    """Both tokenizers as functions from a text to (id, bytes) pairs, read from the vocabularies' own files."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    return (
        lambda t: [(i, bytes(letter[c] for c in first.id_to_token(i))) for i in first.encode(f" {t}", add_special_tokens=False).ids],
        lambda t: [(i, piece(i)) for i in second.encode(t)],
    )


def walk(a, b):
    """Links and groups of two token rows."""
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    links, groups, i, j = [], [([], [])], 0, 0
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = ends[0][i], ends[1][j]
        if end_a <= end_b:
            groups[-1][0].append(a[i][0])
            i += 1
        if end_b <= end_a:
            groups[-1][1].append(b[j][0])
            j += 1
        if end_a == end_b:
            groups.append(([], []))
    return links, groups[:-1]


@pytest.mark.parametrize("limits", [{}, {"slice_chars": 40, "shard_pairs": 30, "task_pairs": 2}])
def test_documents_match_a_plain_walk(spark, limits):
    first, second = tokens()
    walked = []
    for text in TEXTS:
        a, b = (first(text), second(text)) if text else ([], [])
        same = all(b"".join(x for _, x in side) == f" {text}".encode() for side in (a, b))
        walked.append((a, b, *walk(a, b)) if text and same else None)
    count = Counter(link for w in walked if w for link in w[2])
    best = {piece: max(n for (_, p), n in count.items() if p == piece) for _, piece in count}
    want = Counter()
    for i, w in enumerate(walked):
        row = (0,) * 6 + ("",)
        if w:
            a, b, links, groups = w
            text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            row = (
                len(a), len(b), len(groups), len(links), sum(count[k] == best[k[1]] for k in links),
                sum(count[k] for k in links), hashlib.sha256(text.encode()).hexdigest(),
            )
        want[(i if i else None, *row)] += 1
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id LONG, text STRING, slice STRING")
    got = alignment.aligned_documents(docs.coalesce(2), **limits)
    assert Counter(map(tuple, got.collect())) == want
    assert sum(w is None for w in walked) == 3  # null, empty, and the one with a sign that stands for a space


def test_an_empty_table_gives_an_empty_result(spark):
    got = alignment.aligned_documents(spark.createDataFrame([], "doc_id LONG, text STRING"))
    assert got.columns == ["doc_id", *alignment.COUNTS, "groups_sha256"] and got.collect() == []


def test_perfect_hash_fills_all_places_once():
    keys = np.random.default_rng(2).choice(10**9, 20_000, replace=False)
    perfect = alignment.PerfectHash.unpack(alignment.PerfectHash.of(keys).pack())
    assert np.array_equal(np.sort(perfect.places(keys)), np.arange(len(keys)))
    assert not len(alignment.PerfectHash.of(keys[:0]).places(keys[:0]))
