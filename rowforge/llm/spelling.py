"""Spelling variants: words one edit apart, each led to its commonest neighbour.

A word is cut into two disjoint chunks; one edit leaves at least one of them
whole.  The other word offers its grams at the places where such a chunk can
stand: the same place, or one further if it is longer.  Equal chunks meet in a
join and the pair is then verified.  So that a common stem doesn't bring all its
words together, each chunk is joined along with a half of the rest of the word,
which is cut by the same rule.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.llm.tables import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent a word must be to be taken for the right form.
FORM_RATIO = 5
#: Different words that a task counts before it passes them on.
TASK_WORDS = 500_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def lowered(counts: Counter) -> pd.DataFrame:
        ascii_lower = (word.encode().lower().decode() for word in counts)  # bytes.lower changes A-Z alone
        return pd.DataFrame({"word": list(ascii_lower), "n": list(counts.values())})

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.iloc[:, 0]:
            counts.update(WORD.findall(text or ""))
            if len(counts) > TASK_WORDS:
                yield lowered(counts)
                counts.clear()
    if counts:
        yield lowered(counts)


def frequent_words(
    docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Words (A-Z lower-cased) of at least ``min_length`` letters and how often they occur, if ``min_count`` times or more."""
    counted = docs.select(text_col).mapInPandas(_count_words, "word string, n long")
    return counted.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keys(word: Column, length: Column, shift: int) -> Column:
    """Hashes of a word of ``length`` letters without one of its four parts, or of a word ``shift`` letters longer.

    Two parts form a chunk; what remains without one part is the other chunk
    whole and half of this one.  In the longer word, all that follows the part left
    out stands ``shift`` places further on.
    """
    half = F.floor(length / 2).cast("int")
    quarter = F.floor(half / 2).cast("int")
    cuts = [F.lit(0), quarter, half, half + F.floor((length - half) / 2).cast("int"), length]
    kept = lambda i: (F.substring(word, F.lit(1), cuts[i]), F.substring(word, cuts[i + 1] + shift + 1, length))
    return F.array(*(F.xxhash64(length, F.lit(i), *kept(i)) for i in range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) that differ by exactly one inserted, deleted or replaced letter, in both directions.

    ``words`` has different words in ``word``, each of four letters or more.
    """
    length = F.length("word")
    chunks = words.select("word", length.alias("length"), F.explode(_keys(F.col("word"), length, 0)).alias("key"))
    longer = words.select("word", length.alias("length"), F.explode(_keys(F.col("word"), length - 1, 1)).alias("key"))
    grams = chunks.union(longer).toDF("near", "near_length", "key")
    once = (F.col("near_length") > F.col("length")) | (F.col("near") > F.col("word"))
    verified = F.levenshtein("word", "near", 1) == 1
    pairs = stored(chunks.join(grams, "key").where(once & verified).select("word", "near").distinct(), "near-words")
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form; every form is more frequent than its word, so no circle exists."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = stored(further, "roots")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """Every frequent word with its right form, if it looks like a variant of a much more frequent word.

    Returns ``word``, ``form`` (the most frequent word one edit away, ties to the first
    by code point, if it occurs at least ``ratio`` times as often; else null), ``root``
    (the end of the chain of forms; the word itself if it has none), ``n``, ``n_near``
    (words one edit away) and ``form_n``.  Null and empty texts hold no words; repeated
    rows count each; other columns are not read.  An empty table gives an empty result.
    """
    if min_length < 4:
        raise ValueError("words are cut into four parts, so min_length must be at least 4")
    words = stored(frequent_words(docs, text_col, min_length, min_count), "words")
    pairs = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("form")))
    nearest = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    judged = stored(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.col1")).alias("form_n"),
        ), "forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
