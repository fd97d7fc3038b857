"""Text functions built only from Spark's JVM-side string and array functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of white space: Java's \s (space, \t, \n, \x0B, \f, \r), every Unicode
# separator (\p{Z}: no-break spaces, line and paragraph separators) and the
# remaining characters that Unicode-aware splitting treats as blanks
# (U+001C to U+001F and U+0085).
WHITESPACE_RUN = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"
# Runs of characters that are not Unicode letters, digits or underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Runs of characters outside the ASCII word class [A-Za-z0-9_].
ASCII_NON_WORD_RUN = r"[^A-Za-z0-9_]+"
# One character outside U+0000..U+007F (a whole code point, surrogates included).
NON_ASCII_CHAR = r"[^\x{00}-\x{7F}]"

TOKEN_MODES = ("whitespace", "unicode", "ascii")


def _drop_empty(arr: Column) -> Column:
    # array_remove runs in generated code, unlike a filter with a lambda.
    return F.array_remove(arr, "")


def _pieces(c: Column, mode: str) -> Column:
    """Non-empty pieces before any per-piece lower-casing."""
    if mode == "whitespace":
        return _drop_empty(F.split(c, WHITESPACE_RUN))
    if mode == "unicode":
        return _drop_empty(F.split(F.lower(c), NON_WORD_RUN))
    if mode == "ascii":
        return _drop_empty(F.split(c, ASCII_NON_WORD_RUN))
    raise ValueError(f"mode must be one of {TOKEN_MODES}, got {mode!r}")


def tokenize(col: Column | str, mode: str = "unicode") -> Column:
    """Split text into an array of non-empty tokens.

    ``whitespace``: tokens are maximal runs of non-blank characters; case and
    punctuation are kept.
    ``unicode``: lower-case the text with the Unicode mapping, then split on
    runs of characters other than letters, digits and underscore.
    ``ascii``: split on runs outside ``[A-Za-z0-9_]`` (accented and Cyrillic
    letters separate words), then lower-case every piece.
    A null text gives null; an empty text gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = _pieces(c, mode)
    return F.transform(pieces, F.lower) if mode == "ascii" else pieces


def explode_tokens(
    df: DataFrame,
    col: str,
    mode: str = "unicode",
    keep: tuple[str, ...] = (),
    alias: str = "word",
    position: str | None = None,
) -> DataFrame:
    """One row per token of ``col`` (as :func:`tokenize`), with the ``keep`` columns.

    With ``position`` the token's 1-based place in its text is added.  In
    ``ascii`` mode pieces are lower-cased after the explode, which keeps the
    whole step in generated code.
    """
    pieces = _pieces(F.col(col), mode)
    if position is None:
        out = df.select(*keep, F.explode(pieces).alias(alias))
    else:
        out = df.select(*keep, F.posexplode(pieces).alias(position, alias)).withColumn(
            position, (F.col(position) + 1).cast("int")
        )
    return out.withColumn(alias, F.lower(alias)) if mode == "ascii" else out


def strip_non_ascii(col: Column | str) -> Column:
    """Delete every character outside U+0000..U+007F; nothing is transliterated or trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, NON_ASCII_CHAR, "")


def head_and_count(col: Column | str) -> tuple[Column, Column]:
    """First blank-separated token of a line and the number of tokens after it."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = _drop_empty(F.split(c, r"\s+"))
    return F.get(tokens, 0), F.greatest(F.size(tokens) - 1, F.lit(0))


def regex_field(col: Column | str, pattern: str, group: int, dtype: str | None = None) -> Column:
    """A capture group of ``pattern``; with ``dtype`` a failed match or bad value is null."""
    c = F.col(col) if isinstance(col, str) else col
    field = F.regexp_extract(c, pattern, group)
    if dtype is None:
        return field
    return F.when(field != "", field.try_cast(dtype))
