"""Quality rules: fixed limits first, then robust multivariate outliers.

Every text is described by a few statistics.  For each language and source a
minimum-covariance-determinant estimate of their mean and covariance is found
by concentration steps (refit on the nearest part of the group, measure again),
and texts whose Mahalanobis distance from it is too large are rejected.  All of
it is DataFrame work: per-text array expressions and grouped sums.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.tables import stored, unused
from rowforge.session import read_table

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Share of a group from which its mean and covariance are estimated.
CORE_SHARE = 0.75
STEPS = 3
#: Texts of a smaller source are measured against their whole language, those of a smaller language against all texts.
MIN_GROUP = 200
FEATURES = ["f_length", "f_symbols", "f_repeats", "f_capitals"]
#: Median and 99.9% quantile of the chi-squared distribution with len(FEATURES) = 4 degrees of freedom.
#: Squared distances are scaled so that half of a group lies within MEDIAN; one over MAX_DISTANCE rejects a text.
MEDIAN = 3.357
MAX_DISTANCE = 18.467
#: Least standard deviation of each feature, so that a constant one does not reject every change:
#: about what chance alone gives the root of a rate in a text of MIN_WORDS words.
LEAST_SPREAD = 0.1
#: Parts into which the join of a group with its estimate is dealt.
SALTS = 32


def _count(text: Column, unwanted: str) -> Column:
    return F.length(F.regexp_replace(text, unwanted, "")).cast("long")


def _repeated_words(words: Column, hashes: Column) -> dict[str, Column]:
    """Window hashes of a text, and whether any occurs twice."""
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    several = F.size(words) > WINDOW
    return {"_windows": F.when(several, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window))}


def _covered(windows: Column, ordered: Column) -> Column:
    """Words inside windows that occur twice or more, from (hash, start) in order."""
    same = lambda x, i: (F.get(ordered, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))
    starts = F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))
    begin = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"))
    return F.coalesce(F.aggregate(starts, begin, step, lambda acc: acc["n"]), F.lit(0))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of every whole text.

    Words are runs of non-blank characters.  A null or empty text has zero of
    everything.  Columns added: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and n_capitals (A-Z).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    split = docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS)))
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = hashed.withColumns(_repeated_words(F.col("_words"), F.col("_hashes")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.withColumn("_ordered", F.when(repeats, pairs))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        ordered.withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": _count(text, r"[^#*$%&|<>]+"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _covered(F.col("_windows"), F.col("_ordered")).cast("long"),
                "n_capitals": _count(text, "[^A-Z]+"),
            }
        )
        .drop("_words", "_hashes", "_windows", "_ordered", "_lines")
    )


def _features() -> dict[str, Column]:
    # The root of a count spreads alike whether the count is small or large, so rare marks do not stretch the tail.
    rate = lambda n: F.sqrt(F.col(n) / F.greatest("n_words", F.lit(1)))
    return {
        "f_length": F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))),
        "f_symbols": rate("n_symbols"),
        "f_repeats": rate("n_repeat_words"),
        "f_capitals": rate("n_capitals"),
    }


PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def _inverted(fits: DataFrame) -> DataFrame:
    """Replace covariances c_i_j by the entries of the inverse matrix (sweep operator)."""
    name = lambda i, j: f"c_{min(i, j)}_{max(i, j)}"
    for k in range(len(FEATURES)):
        pivot = F.col(name(k, k))
        swept = {}
        for i, j in PAIRS:
            own = F.col(name(i, j))
            if i == j == k:
                swept[name(i, j)] = -1 / pivot
            elif k in (i, j):
                swept[name(i, j)] = own / pivot
            else:
                swept[name(i, j)] = own - F.col(name(i, k)) * F.col(name(j, k)) / pivot
        fits = fits.withColumns(swept)
    return fits.withColumns({name(i, j): -F.col(name(i, j)) for i, j in PAIRS})


def _fit(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance of the features of every group."""
    means = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
    spread = [
        (F.covar_pop(FEATURES[i], FEATURES[j]) + (LEAST_SPREAD**2 if i == j else 0)).alias(f"c_{i}_{j}")
        for i, j in PAIRS
    ]
    return _inverted(rows.groupBy("lang_group", "source_group").agg(*means, *spread))


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows with one row per group; a group with very many rows is dealt over several tasks."""
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(copies, ["lang_group", "source_group", "salt"])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the fit joined to it."""
    off = [F.col(f) - F.col(f"m_{i}") for i, f in enumerate(FEATURES)]
    terms = [off[i] * off[j] * F.col(f"c_{i}_{j}") * (1 if i == j else 2) for i, j in PAIRS]
    return sum(terms[1:], terms[0])


def _share_within(rows: DataFrame, share: float) -> DataFrame:
    """The distance within which ``share`` of each group lies, to about a hundredth."""
    step = F.round(F.log(F.col("distance") + 1e-9) * 100)  # few distinct values, so the exact percentile stays small
    return rows.groupBy("lang_group", "source_group").agg(
        F.exp(F.percentile(step, share) / 100).alias("limit")
    )


def robust_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the scaled squared distance from the robust fit of the row's group.

    ``rows`` has the feature columns, ``lang_group``, ``source_group`` and ``salt``.
    """
    measured = _joined(rows, _fit(rows)).select(*rows.columns, _distance().alias("distance"))
    for _ in range(STEPS):
        near = stored(measured, "distances")
        core = _joined(near, _share_within(near, CORE_SHARE)).where(F.col("distance") <= F.col("limit") * 1.01)
        measured = _joined(rows, _fit(core)).select(*rows.columns, _distance().alias("distance"))
    final = stored(measured, "distances")
    scaled = _joined(final, _share_within(final, 0.5))
    # The fit of a core is too narrow; half of the group shows by how much.
    narrow = F.greatest(F.col("limit") / MEDIAN, F.lit(1.0))
    return scaled.select(*rows.columns, (F.col("distance") / narrow).alias("distance"))


def _grouped(usable: DataFrame) -> DataFrame:
    """Deal texts to the groups that are fitted; ``judged`` marks the one group that judges a text.

    That is the narrowest of its source, its language and all texts that has
    MIN_GROUP texts (all texts may be fewer).  A language, or all texts, is only
    fitted if it judges some text, and then on every text it has.
    """
    sources = usable.groupBy("lang_group", "source_group").agg(F.count("*").alias("n_source"))
    langs = sources.groupBy("lang_group").agg(F.sum("n_source").alias("n_lang"), F.min("n_source").alias("least_source"))
    least = langs.agg(F.min("n_lang").alias("least_lang"))
    sized = _joined(usable, sources.join(langs, "lang_group").crossJoin(F.broadcast(least)))
    small = lambda n: F.col(n) < MIN_GROUP
    lang, source = F.concat(F.lit("="), "lang_group"), F.concat(F.lit("="), "source_group")
    group = lambda lang, source, judged: F.struct(lang.alias("lang_group"), source.alias("source_group"), judged.alias("judged"))
    groups = F.array(
        F.when(~small("n_source"), group(lang, source, F.lit(True))),
        F.when(~small("n_lang") & small("least_source"), group(lang, F.lit(""), small("n_source"))),
        F.when(small("least_lang"), group(F.lit(""), F.lit(""), small("n_lang"))),
    )
    others = [c for c in usable.columns if c not in ("lang_group", "source_group")]
    return sized.select(*others, F.explode(F.array_compact(groups)).alias("group")).select(*others, "group.*")


def _row_key(*columns: str) -> Column:
    """Names a row by what its verdict depends on; equal rows share a verdict."""
    return F.xxhash64(*columns)


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``distance`` and ``kept``.

    A text under MIN_WORDS words or with over MAX_REPEATED_PERCENT percent of
    its words in repeated windows fails outright (null and empty texts do).
    The others are kept unless they lie further than MAX_DISTANCE from the
    robust fit of their language and source.  If fewer than MIN_GROUP such texts
    share these, the fit of the whole language judges them, or that of all texts
    if the language has too few.  Null languages and sources are groups of their own.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    named = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang_group"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_group"),
        _row_key(id_col, text_col, lang_col, source_col).alias("row_key"),
    )
    stats = stored(text_statistics(named).drop("text").withColumn("base_failed", base), "text-statistics")
    salt = F.pmod(F.col("row_key"), F.lit(SALTS)).cast("int")
    usable = stats.where(~F.col("base_failed")).withColumns(_features() | {"salt": salt})
    failed = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    measured = robust_distances(_grouped(usable)).where("judged").select(*failed.columns)
    kept = F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False))
    return measured.union(failed).withColumn("kept", kept).drop("lang_group", "source_group")


def keep_good_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    names = (id_col, text_col, lang_col, source_col)
    judged = judge_documents(docs, *names)
    key = unused(docs, "_row_key")
    rejected = judged.where(~F.col("kept")).select(F.col("row_key").alias(key)).distinct()
    return docs.join(rejected, _row_key(*names) == F.col(key), "left_anti")


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
