"""Language identification by compression.

A text is compressed once for every language, with text of that language as the
dictionary; the language that leaves the fewest bytes wins.  Long texts are
compressed in blocks, so all of a text weighs the same.  Dictionaries are bounded
samples of labelled documents; everything else reads whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.session import read_table

#: The sample: texts per language, characters of each, and languages (the most frequent ones).
SAMPLE_TEXTS = 256
SAMPLE_CHARS = 500
MAX_LANGUAGES = 200
BLOCK_BYTES = 8_000
LEVEL = 9
#: A lead over the second language below this share of its size is no clear result.
MIN_MARGIN = 0.01
UNKNOWN = "und"

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")
_RESULT = "language string, score double, clear boolean"


def _letters(text: str | None) -> bytes:
    """The lower-cased words of a text with single spaces between them; empty if it has no letter."""
    words = _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS,
    sample_chars: int = SAMPLE_CHARS, max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """A dictionary of sample text for each label, from rows with a text and a label.

    The sample holds at most ``sample_texts`` different texts per language, chosen by
    their hashes, and of each its first ``sample_chars`` characters.  Only the
    ``max_languages`` commonest labels are learned; the result has them in that order (ties by name).
    """
    mark = F.xxhash64(text_col)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), mark.alias("mark"),
        F.pmod(mark, F.lit(sample_texts)).alias("bin"),
    )
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    learned: dict[str, list[bytes]] = {row.lang: [] for row in common}
    chosen = rows.where(F.col("lang").isin(list(learned))).groupBy("lang", "bin").agg(F.min("mark").alias("mark"))
    samples = (  # at most max_languages * sample_texts marks are broadcast
        rows.join(F.broadcast(chosen.select("lang", "mark")), ["lang", "mark"])
        .select("lang", "mark", F.substring("text", 1, sample_chars).alias("text")).dropDuplicates(["lang", "mark"])
    )
    for row in samples.orderBy("lang", "mark").collect():
        learned[row.lang].append(_letters(row.text))
    return {lang: b" ".join(texts) for lang, texts in learned.items() if any(texts)}


@lru_cache(maxsize=1)
def _compressors(learned: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    """One compressor per language, and one without a dictionary."""
    own = []
    for lang, sample in learned:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        own.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=words)))
    return [*own, (UNKNOWN, zstandard.ZstdCompressor(level=LEVEL))]


def identify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """The language of a text, its lead over the next best as a share of that one's size, and whether that is clear."""
    letters = _letters(text)
    if not letters or len(compressors) == 1:
        return UNKNOWN, 0.0, False
    blocks = [letters[i : i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(block)) for block in blocks) for _, c in compressors]
    best = min(range(len(sizes) - 1), key=sizes.__getitem__)
    second = min(size for i, size in enumerate(sizes) if i != best)
    score = max(0.0, 1 - sizes[best] / second)
    return compressors[best][0], score, score >= MIN_MARGIN


def language_column(learned: dict[str, bytes], text: str | Column = "text") -> Column:
    """Struct (language, score, clear) of whole texts; ties go to the language learned first.

    ``language`` is ``und`` for a text that is null or has no letter, and if no
    language was learned.  ``clear`` is false where the lead is too narrow to rely on.
    """
    model = tuple(learned.items())

    @F.pandas_udf(_RESULT)
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [identify(text, _compressors(model)) for text in texts]
            yield pd.DataFrame(found, columns=["language", "score", "clear"])

    return identified(text)


def documents_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language_column(learn_languages(docs.where(~held_out))).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.clear").alias("clear"),
    )
