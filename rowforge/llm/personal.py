"""Personal data: patterns for direct identifiers, and terms that give their owners away.

Masking an address does not hide its owner if a rare name always comes with it.
From co-occurrence over the whole corpus this estimates how strongly each term
reveals an identifier in the same text, P(identifier | term), and treats terms
over a disclosure threshold as personal data too.  Direct identifiers are
generalised to their kind; revealing terms are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.tables import others, stored
from rowforge.session import read_table

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Each pattern starts where a run of its first characters starts (or the last
#: match ended) and never gives characters back, which keeps long texts linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Share of the texts with a term that hold the same identifier, beyond what chance gives, from which the term reveals it.
MAX_DISCLOSURE = 0.5
#: Different texts in which a term must come with an identifier before the share counts.
MIN_TEXTS = 3
#: Matches or words of a text that are worked through together.
CHUNK = 256
BLANKS = r"[\x20\x09-\x0D]+"


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_chunks(items: Column, after: Callable[[Column, Column], Column], fold: Callable[[Column, Column], Column]) -> Column:
    """Array of ``fold(chunk, at)`` over chunks of an array, and once more with a null chunk at the end.

    ``after(at, chunk)`` leads the offset ``at`` over a chunk.  An array or text that
    grows with each item is copied each time; in chunks it stays short, so the work
    grows with the number of items and not with its square.
    """
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / CHUNK).cast("int")
    cut = lambda items: F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * CHUNK + 1, CHUNK))
    first = F.array(F.lit(0).cast("long"))
    starts = lambda chunks: F.aggregate(chunks, first, lambda at, chunk: F.concat(at, F.array(after(F.element_at(at, -1), chunk))))
    return _bound(_bound(items, cut), lambda chunks: F.zip_with(chunks, starts(chunks), fold))


def _spans_of(pieces: Column, length: Callable[[Column], Column], step: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``step`` finds in the pieces of a text, which have a ``length`` each."""
    none = F.array().cast(_FOUND)
    after = lambda at, chunk: F.aggregate(chunk, at, lambda total, piece: total + length(piece))
    fold = lambda chunk, at: F.coalesce(
        F.aggregate(chunk, F.struct(at.alias("at"), none.alias("found")), step, lambda acc: acc["found"]), none
    )
    return F.flatten(_in_chunks(pieces, after, fold))


def _matches(text: Column, kind: str) -> Column:
    """Array of (start, kind_no, kind, end, value) of one kind, invalid matches left out.

    The pieces between matches give the offsets that the matches themselves lack.
    """
    pattern = PATTERNS[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    number = list(PATTERNS).index(kind)
    length = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["hit"]), F.lit(0))

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), end.alias("end"), piece["hit"].alias("value")
        )
        valid = piece["hit"].isNotNull() & _valid(kind, piece["hit"])
        return F.struct(end.alias("at"), F.when(valid, F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    return _spans_of(pieces, length, step)


_FOUND = "array<struct<start:bigint,kind_no:int,kind:string,end:bigint,value:string>>"


def identifier_spans(text: Column) -> Column:
    """Direct identifiers in a text, by start and then kind; none in a null or empty text.

    Matches of one kind do not overlap, and a match that fails its check (a part
    over 255, a wrong check digit, too few digits) is dropped as a whole.
    """
    text = F.coalesce(text, F.lit(""))
    could_be = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(_FOUND)
    found = [F.when(could_be.get(k, text.rlike("[0-9][^A-Za-z]*[0-9]")), _matches(text, k)).otherwise(none) for k in PATTERNS]
    return F.array_sort(F.concat(*found))


def _term(word: Column) -> Column:
    """A word as it is compared: lower case, without punctuation around it."""
    return F.lower(F.btrim(word, F.lit(".,;:!?()[]{}\"'<>|*#$%&")))


def _terms(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, BLANKS), _term)), "")


def _texts_held(column: str) -> list[Column]:
    """Count and mark of the distinct texts of a group; groups with the same texts have the same."""
    return [F.count("*").alias(f"n_{column}"), F.struct(F.bit_xor("row_id"), F.bit_xor(F.xxhash64("row_id"))).alias(f"{column}_texts")]


def _together(found: DataFrame) -> DataFrame:
    """(n_holders, term, n_both) for terms that may reveal an identifier.

    ``n_holders`` counts the different texts with the identifier, ``n_both`` those
    that also use the term outside identifiers.  Identifiers and terms in fewer than
    MIN_TEXTS texts are left out, as they can't come together often enough.
    Identifiers that stand in exactly the same texts count alike, and so do such
    terms: one of each is compared, so a long list that is repeated as a whole does
    not pair all its addresses with all its words.
    """
    holders = found.where(F.size("spans") > 0)
    held = holders.select("row_id", F.explode("spans").alias("s")).select("row_id", F.xxhash64("s.kind", "s.value").alias("identifier"))
    held = stored(held.distinct(), "held-identifiers")
    shared = held.groupBy("identifier").agg(*_texts_held("holders")).where(F.col("n_holders") >= MIN_TEXTS)
    shared = shared.groupBy("n_holders", "holders_texts").agg(F.min("identifier").alias("identifier")).drop("holders_texts")
    held = stored(held.join(shared, "identifier"), "shared-identifiers")
    texts = holders.join(held.select("row_id").distinct(), "row_id", "left_semi")
    texts = texts.select("row_id", _terms(_replaced(F.col("text"), F.col("spans"), lambda s: F.lit(" "))).alias("terms"))
    texts = stored(texts.dropDuplicates(["row_id"]), "terms-with-identifiers")
    used = texts.select("row_id", F.explode("terms").alias("term"))
    seen = stored(used.groupBy("term").agg(*_texts_held("seen")).where(F.col("n_seen") >= MIN_TEXTS), "repeated-terms")
    compared = stored(seen.groupBy("n_seen", "seen_texts").agg(F.min("term").alias("term")), "compared-terms")
    both = used.join(compared, "term").join(held, "row_id").groupBy("identifier", "n_holders", "n_seen", "seen_texts").agg(F.count("*").alias("n_both"))
    # These texts alone show that a common word reveals nothing, which spares counting it everywhere.
    both = both.where((F.col("n_both") >= MIN_TEXTS) & (F.col("n_both") >= MAX_DISCLOSURE * F.col("n_seen")))
    return both.join(seen, ["n_seen", "seen_texts"]).select("n_holders", "term", "n_both").distinct()


def _least_texts() -> Column:
    """At least so many different texts are in a group: places that their marks take in a table of 256 bits.

    Unlike an exact count it is combined before the shuffle.
    """
    part, bit = F.pmod(F.shiftright("row_id", 6), F.lit(4)), F.pmod("row_id", F.lit(64)).cast("int")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    taken = [F.bit_count(F.bit_or(F.when(part == k, place).otherwise(F.lit(0).cast("long")))) for k in range(4)]
    return sum(taken[1:], taken[0])


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that reveal an identifier, in every text that uses them: (row_id, term, disclosure).

    ``found`` has ``text``, ``row_id`` and ``spans``.  Of the different texts that
    use a term, a share p holds the same identifier; of all texts, a share q does.
    The disclosure is (p - q) / (1 - q): 1 if the identifier always comes with the
    term, 0 if the term tells nothing, as with an address that stands in most texts.
    """
    suspects = stored(_together(found), "suspect-terms")
    # Stored, their size is known, and a small set of terms is sent to the texts instead of all texts' terms to it.
    terms = stored(suspects.groupBy("term").agg(F.max("n_both").alias("most_both")), "distinct-suspects")
    # Most suspects are common words of texts that were copied with small changes; a lower bound of their texts clears them.
    common = _terms_of(found).join(terms, "term").groupBy("term", "most_both").agg(_least_texts().alias("n_least"))
    rare = stored(common.where(F.col("most_both") >= MAX_DISCLOSURE * F.col("n_least")).select("term"), "rare-suspects")
    uses = stored(_terms_of(found).join(rare, "term").distinct(), "texts-with-suspects")
    used = uses.groupBy("term").agg(F.count("*").alias("n_texts"))
    n_all = found.select("row_id").distinct().count()
    given, always = F.col("n_both") / F.col("n_texts"), F.col("n_holders") / F.lit(max(n_all, 1))
    share = F.when(always < 1, (given - always) / (1 - always)).otherwise(0.0)
    disclosed = suspects.join(used, "term").groupBy("term").agg(F.max(share).alias("disclosure"))
    return uses.join(disclosed.where(F.col("disclosure") >= MAX_DISCLOSURE), "term").select("row_id", "term", "disclosure")


def _terms_of(found: DataFrame) -> DataFrame:
    """(row_id, term): the distinct terms of every row."""
    return found.select("row_id", F.explode(_terms(F.col("text"))).alias("term"))


def _term_spans(text: Column, terms: Column) -> Column:
    """Spans of the words of a text whose compared form is in ``terms``."""
    blanks = F.regexp_extract_all(text, F.lit(BLANKS), F.lit(0))
    words = F.zip_with(F.split(text, BLANKS), blanks, lambda w, b: F.struct(w.alias("word"), b.alias("blank")))
    length = lambda piece: F.length(piece["word"]) + F.coalesce(F.length(piece["blank"]), F.lit(0))

    def step(acc: Column, piece: Column) -> Column:
        end = acc["at"] + F.length(piece["word"])
        span = F.struct(acc["at"].alias("start"), F.lit(len(PATTERNS)).alias("kind_no"), F.lit(TERM).alias("kind"), end.alias("end"), piece["word"].alias("value"))
        more = F.when(F.array_contains(terms, _term(piece["word"])), F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct((end + F.coalesce(F.length(piece["blank"]), F.lit(0))).alias("at"), more.alias("found"))

    return _spans_of(words, length, step)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: direct identifiers and the terms that reveal them.

    Each span has start, kind_no, kind, end and value; offsets count code
    points.  All rows and columns stay, repeated rows too, but for a column
    ``spans`` that the input has already; a null text has no spans.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    found = stored(rows.withColumns({"spans": identifier_spans(text), "row_id": F.xxhash64(text)}), "identifiers")
    found = found.withColumn("text", text)
    held = revealing_terms(found).groupBy("row_id").agg(F.collect_set("term").alias("terms"))
    # Stored, its size is known: while it is small it is sent to the texts, which then stay in place.
    both = found.drop("text").join(stored(held, "texts-with-terms"), "row_id", "left")
    added = F.when(F.col("terms").isNotNull(), F.array_sort(F.concat("spans", _term_spans(text, F.col("terms")))))
    kept = (F.col("row")[column].alias(column) for column in others(docs, "spans"))
    return both.select(*kept, F.coalesce(added, "spans").alias("spans"))


def _replaced(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """A text with ``mask(span)`` in place of each span; of overlapping spans the first is replaced."""
    after = lambda at, chunk: F.aggregate(chunk, at, lambda end, s: F.greatest(end, s["end"]))
    part = lambda text, start, length: F.substring(text, (start + 1).cast("int"), length.cast("int"))

    def fold(chunk: Column, base: Column) -> Column:
        def replaced(own: Column) -> Column:
            def step(acc: Column, s: Column) -> Column:
                gap = part(own, acc["at"] - base, F.greatest(s["start"] - acc["at"], F.lit(0)))
                more = F.when(s["start"] >= acc["at"], F.concat(acc["text"], gap, mask(s))).otherwise(acc["text"])
                return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), more.alias("text"))

            return F.aggregate(chunk, F.struct(base.alias("at"), F.lit("").alias("text")), step, lambda acc: acc["text"])

        rest = part(text, base, F.length(text))
        return F.when(chunk.isNull(), rest).otherwise(_bound(part(text, base, after(base, chunk) - base), replaced))

    return F.when(F.size(spans) > 0, F.array_join(_in_chunks(spans, after, fold), "")).otherwise(text)


def sanitise(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Generalise identifiers to ``[kind]`` and remove revealing terms; takes :func:`find_personal_data`'s rows."""
    mask = lambda s: F.when(s["kind"] == TERM, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    return found.withColumn(text_col, _replaced(F.col(text_col), F.col("spans"), mask))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of identifiers by kind, a digest of their spans, and all spans, for every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *(count(k) for k in PATTERNS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
