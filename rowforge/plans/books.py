"""Word counting and text cleaning over book lines.

Tokens are produced by JVM-side ``split``/``filter`` expressions and counted
with a partially aggregated ``groupBy``, so the few dominant words are
combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.text import explode_tokens, strip_non_ascii
from rowforge.operators.ranking import top_k, with_global_position
from rowforge.session import read_table


def book_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_lines")


def word_counts(lines: DataFrame, mode: str, col: str = "value") -> DataFrame:
    """``(word, count)`` over all lines for a tokenizing ``mode`` (see :func:`tokenize`)."""
    words = explode_tokens(lines, col, mode)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-separated tokens with case and punctuation kept."""
    return word_counts(book_lines(spark, base_dir), "whitespace")


# Reference SQL (DuckDB) token lists for each tokenizing mode.
_WS_TOKENS = (
    "list_filter(regexp_split_to_array(value, '[\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+'), lambda x: x <> '')"
)
_UNICODE_TOKENS = "list_filter(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}_]+'), lambda x: x <> '')"
_ASCII_TOKENS = (
    "list_transform(list_filter(regexp_split_to_array(value, '[^A-Za-z0-9_]+'), lambda x: x <> ''), lambda x: lower(x))"
)


def _count_sql(tokens: str) -> str:
    return f"""SELECT word, count(*) AS count
FROM (SELECT unnest({tokens}) AS word FROM book_lines) w GROUP BY word"""


WORD_COUNT_RAW_SQL = _count_sql(_WS_TOKENS)


def word_count_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words split on anything but Unicode letters, digits and underscore."""
    return word_counts(book_lines(spark, base_dir), "unicode")


WORD_COUNT_NORMALIZED_SQL = _count_sql(_UNICODE_TOKENS)


def _positioned(counts: DataFrame) -> DataFrame:
    numbered = with_global_position(counts, [F.asc("count"), F.asc("word")], "position")
    return numbered.select("position", "word", "count")


def word_count_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized word counts from rarest to most frequent, numbered from 1."""
    return _positioned(word_count_normalized(spark, base_dir))


def _positioned_sql(tokens: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY count, word) AS position, word, count
FROM ({_count_sql(tokens)}) c"""


WORD_COUNT_SORTED_SQL = _positioned_sql(_UNICODE_TOKENS)


def word_count_ascii_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of words split on ASCII non-word characters, lower-cased, rarest first."""
    return _positioned(word_counts(book_lines(spark, base_dir), "ascii"))


WORD_COUNT_ASCII_SORTED_SQL = _positioned_sql(_ASCII_TOKENS)


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized words, ties in code-point order."""
    ranked = top_k(word_count_normalized(spark, base_dir), [F.desc("count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({_count_sql(_UNICODE_TOKENS)}) c ORDER BY count DESC, word LIMIT 20"""


def book_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per normalized word occurrence with its line and 1-based position."""
    lines = book_lines(spark, base_dir)
    tokens = explode_tokens(lines, "value", "unicode", keep=("line_id", "book_id", "line_no"), position="pos")
    return tokens.select("line_id", "book_id", "line_no", "pos", "word")


BOOK_TOKENS_SQL = f"""SELECT line_id, book_id, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, book_id, line_no, {_UNICODE_TOKENS} AS t FROM book_lines) x"""


def book_lines_ascii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book line with its non-ASCII characters deleted."""
    return book_lines(spark, base_dir).select("line_id", strip_non_ascii("value").alias("value_ascii"))


BOOK_LINES_ASCII_SQL = """
SELECT line_id, regexp_replace(value, '[^\\x00-\\x7F]', '', 'g') AS value_ascii FROM book_lines
"""


def book_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of every book weighed by how typical it is of that book (TF-IDF), best first.

    ``score`` is ``n * ln(N / n_books)`` over N books, so a word that all books
    hold scores 0; ``rank`` numbers a book's words by score, ties by word.
    """
    lines = book_lines(spark, base_dir)
    n_total = lines.select("book_id").distinct().count()
    words = explode_tokens(lines, "value", "unicode", keep=("book_id",))
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    scored = counts.join(held, "word").withColumn("score", F.col("n") * F.log(F.lit(float(n_total)) / F.col("n_books")))
    best = Window.partitionBy("book_id").orderBy(F.desc(F.round("score", 6)), "word")
    return scored.select("book_id", "word", "n", "n_books", "score", F.row_number().over(best).alias("rank"))


BOOK_KEYWORDS_SQL = f"""
WITH c AS (SELECT book_id, word, count(*) AS n
           FROM (SELECT book_id, unnest({_UNICODE_TOKENS}) AS word FROM book_lines) w GROUP BY book_id, word),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_books FROM c),
t AS (SELECT *, n * ln((SELECT count(DISTINCT book_id) FROM book_lines) / n_books) AS score FROM s)
SELECT book_id, word, n, n_books, score,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank
FROM t"""
