"""The result rows of the corpus jobs, column by column, against plain Python on made-up texts."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rowforge.llm import lines, packing, personal, pieces, quality, secrets, sharding, simhash, vectors, vocabulary

BLANKS = " \t\n\v\f\r"
SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
# Made up for the tests: credentials, addresses and numbers, whole and damaged.
PARTS = [
    "password", "Secret", "api_key", "apikey", "token", '"', "'", ":", "=", " ", " ", " ", "\n", "\t", "AKIA", "AKIAQ7", "ABCDEFGH2345",
    "deadbeef", "0123456789abcdef", "hunter2", "long.value/with+signs", "jo.doe", "@", "mail.example", ".", "..", "10", "255", "256", "1.2.3.4",
    "1.2.3.4.5.6.7.8", "+1 (555) 555-1234", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "555", "-", "(", ")", "é", "🙂", "words", "Name,",
]


def texts():
    rng = random.Random(5)
    soup = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(300)]
    word = lambda: rng.choice("alpha beta gamma delta omega sigma kappa lambda".split()) + str(rng.randrange(40))
    prose = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(60)]
    near = [f"{prose[0]} and one more", f"{prose[0].upper()}", "only two", "ONLY two"]
    repeated = ["A line that stands in a few documents\n" + "one two three four five six seven eight nine\n" * n for n in range(6)]
    odd = [None, "", " ", "\n", "\n\n x \n", "x" * 30_000, "a b " * 8_000, "é" * 25, "A line that stands in a few documents\v"]
    return soup + prose + near + repeated + odd + odd


TEXTS = texts()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, [None, "en", "de"][i % 3], f"s{i % 2}", None) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    rng = np.random.default_rng(3)
    points = [[float(x) for x in v] for v in rng.integers(-3, 4, size=(150, 4))]  # few distinct values make ties
    points[:5] = [None, [0.0] * 4, [float("nan"), 1.0, 1.0, 1.0], [None, 1.0, 1.0, 1.0], [float("inf"), 0.0, 0.0, 1.0]]
    spark.createDataFrame(list(enumerate(points)), "vec_id LONG, embedding ARRAY<FLOAT>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def by_id(result, *columns):
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows}


def compare(got, want):
    wrong = {i: (TEXTS[i], got[i], want[i]) for i in want if got[i] != want[i]}
    assert not wrong, f"{len(wrong)} differ, such as {next(iter(wrong.values()))}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def spans_text(spans, kinds):
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def test_lines(spark, tables):
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i
    want = {}
    for i, text in enumerate(TEXTS):
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if not gone(i, key(line))]
        want[i] = len(all_lines), len(all_lines) - len(kept), sha("\n".join(kept))
    compare(by_id(lines.documents_without_repeated_lines(spark, tables), "n_lines", "n_dropped", "kept_sha256"), want)


def test_secrets(spark, tables):
    kinds = ["assign", "access", "hex", "random"]
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    want = {}
    for i, text in enumerate(TEXTS):
        text = text or ""
        found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
        found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        n = Counter(kind for kind, *_ in found)
        want[i] = n["assign"], n["access"], n["hex"], sha(spans_text(found, kinds))
    rows = secrets.documents_secrets(spark, tables)
    compare(by_id(rows, "n_assign", "n_access", "n_hex", "base_sha256"), want)
    for i, (spans,) in by_id(rows, "spans").items():
        split = [(s.split(":")[0], *map(int, s.split(":")[1:])) for s in spans.split(",") if s]
        assert spans_text(split, kinds) == spans
        assert sha(spans_text([s for s in split if s[0] != "random"], kinds)) == want[i][3]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def identifiers(text):
    """(kind, start, end) of every direct identifier."""
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    four = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", *m.span()) for m in four if all(int(part) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return found


def test_personal_data(spark, tables):
    kinds = ["email", "ip", "card", "phone", "term"]
    want = {}
    for i, text in enumerate(TEXTS):
        found = identifiers(text)
        n = Counter(kind for kind, *_ in found)
        want[i] = *(n[kind] for kind in kinds[:4]), sha(spans_text(found, kinds))
    rows = personal.documents_personal_data(spark, tables)
    compare(by_id(rows, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"), want)
    for i, (spans,) in by_id(rows, "spans").items():
        split = [(s.split(":")[0], *map(int, s.split(":")[1:])) for s in spans.split(",") if s]
        assert spans_text(split, kinds) == spans
        assert sha(spans_text([s for s in split if s[0] != "term"], kinds)) == want[i][4]


@pytest.mark.parametrize("seed", range(3))
def test_revealing_terms(spark, seed):
    rng = random.Random(seed)
    people = [f"p{i}@mail.example" for i in range(6)]  # made-up addresses
    names = [f"name{i}" for i in range(12)]
    rows = []
    for i in range(120):
        held = rng.sample(range(6), rng.choice([0, 0, 1, 2, 6]))
        used = [names[2 * h + k] for h in held for k in (0, 1) if rng.random() < (0.9, 0.6)[k]] + rng.sample(names, rng.choice([0, 0, 1]))
        rows.append((i, " ".join([f"n{i}", "the", *used, *(people[h] for h in held)])))
    rows += rows[:30]  # repeated rows count once
    held = {text: {text[a:b] for _, a, b in identifiers(text)} for _, text in rows}
    used = {text: set(text.split()) for text in held}
    outside = {text: used[text] - held[text] for text in held}
    want = {}
    for term in set().union(*used.values()):
        for identifier in people:
            both = sum(term in outside[t] and identifier in held[t] for t in held)
            given, always = both / sum(term in used[t] for t in held), sum(identifier in h for h in held.values()) / len(held)
            share = (given - always) / (1 - always)
            if both >= personal.MIN_TEXTS and given >= personal.MAX_DISCLOSURE and share >= personal.MAX_DISCLOSURE:
                want[term] = max(share, want.get(term, 0))
    found = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    found = found.withColumns({"spans": personal.identifier_spans(F.col("text")), "row_id": F.xxhash64("text")})
    got = {r.term: r.disclosure for r in personal.revealing_terms(found).collect()}
    assert want and got == pytest.approx(want)


def test_long_lists_that_repeat_do_not_pair_all_their_entries(spark):
    # Made-up addresses and names: each list holds 3,000 of both, which would be nine million pairs.
    body = " ".join(f"holder{i} h{i}@mail.example" for i in range(3000))
    lists = [(i, f"copy {i} {body}") for i in range(4)] + [(i, f"copy {i} of nothing") for i in range(4, 12)]
    found = spark.createDataFrame(lists, "doc_id LONG, text STRING")
    found = found.withColumns({"spans": personal.identifier_spans(F.col("text")), "row_id": F.xxhash64("text")})
    assert {r.term for r in personal.revealing_terms(found).collect()} == {f"holder{i}" for i in range(3000)}


def test_shards(spark, tables):
    rows = sharding.documents_sharded(spark, tables)
    size = lambda text: len((text or "").encode())
    compare(by_id(rows, "size", "text_crc32", "law"), {i: (size(t) + 1, zlib.crc32((t or "").encode()), "key") for i, t in enumerate(TEXTS)})
    slots = defaultdict(list)
    for shard, slot, grown in by_id(rows, "shard", "slot", "grown_shard").values():
        slots[shard].append(slot)
        assert 0 <= shard < 16 and grown in (shard, 16)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_fingerprints_and_components(spark, tables):
    marks = {}
    for i, text in enumerate(TEXTS):
        words = words_of(lower(text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s, seed=42) for s in shingles], dtype=np.uint64)
        marks[i] = sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))
    component = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            least = min(component[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3)
            changed |= least < component[i]
            component[i] = min(component[i], least)
    want = {i: (f"{marks[i]:016x}", component[i]) for i in marks}
    compare(by_id(simhash.documents_near_duplicates(spark, tables), "fingerprint", "component_id"), want)


def test_quality_statistics(spark, tables):
    want = {}
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        n = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(8)})
        full = [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        want[i] = len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), repeated, failed
    rows = quality.documents_quality(spark, tables)
    compare(by_id(rows, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), want)
    assert all(kept in (True, False) and not (failed and kept) for failed, kept in by_id(rows, "base_failed", "kept").values())


def test_quality_distances_match_a_plain_estimate(spark):
    rng = np.random.default_rng(11)
    points = {"a": rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)), "b": rng.normal(size=(300, 4)) * [1, 2, 3, 0]}
    points["a"][:60] += 9  # a cluster of outliers
    rows = [(f"{g}{i}", g, "s", i % quality.SALTS, *map(float, p)) for g, ps in points.items() for i, p in enumerate(ps)]
    names = "key STRING, lang_group STRING, source_group STRING, salt INT, " + ", ".join(f"{f} DOUBLE" for f in quality.FEATURES)
    got = {r.key: r.distance for r in quality.robust_distances(spark.createDataFrame(rows, names)).collect()}
    for group, p in points.items():
        core = p
        within = lambda d, share: np.exp(np.percentile(np.round(np.log(d + 1e-9) * 100), share * 100) / 100)
        for step in range(quality.STEPS + 1):
            spread = np.cov(core.T, bias=True) + np.eye(4) * quality.LEAST_SPREAD**2
            off = p - core.mean(axis=0)
            distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off)
            core = p[distance <= within(distance, quality.CORE_SHARE) * 1.01]
        distance /= max(within(distance, 0.5) / quality.MEDIAN, 1)
        assert [got[f"{group}{i}"] for i in range(len(p))] == pytest.approx(distance.tolist(), rel=1e-6)


def test_neighbours(spark, tables):
    points = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    usable = {i: np.array(v, dtype=float) for i, v in points.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    want = []
    for q in sorted(i for i in usable if i % 20 == 0):
        near = sorted((-float(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(near, 1)]
    got = vectors.embeddings_nearest(spark, tables).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(tuple(r) for r in got) == want


def test_packed_sequences(spark, tables):
    encode = vocabulary.encoding(vocabulary.read_ranks()).encode_ordinary
    got, bins = defaultdict(list), defaultdict(list)
    for r in packing.documents_packed(spark, tables).collect():
        got[r.doc_id].append((r.piece, r.start, r.n_tokens))
        bins[r.bin_id, r.capacity].append((r.bin_offset, r.n_tokens))
    for i, text in enumerate(TEXTS):  # whole documents, in pieces of the longest length
        n, most = len(encode(text or "")) + packing.END_TOKENS, max(packing.CAPACITIES)
        assert sorted(got[i]) == [(k, k * most, min(most, n - k * most)) for k in range(-(-n // most))]
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), placed in bins.items():  # no gap, no overlap, the shortest length that holds all
        ends = [at + n for at, n in sorted(placed)]
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]]
        assert capacity == min(c for c in packing.CAPACITIES if c >= ends[-1])


def test_pieces(spark, tables):
    rows = by_id(pieces.documents_pieces(spark, tables), "n_pieces", "piece_ids", "round_trip")
    assert all(n == len(ids) for n, ids, _ in rows.values())
    assert all(rows[i][2] for i, text in enumerate(TEXTS) if text)


JOBS = [
    lines.documents_without_repeated_lines, secrets.documents_secrets, personal.documents_personal_data, sharding.documents_sharded,
    simhash.documents_near_duplicates, quality.documents_quality, vectors.embeddings_nearest, packing.documents_packed, pieces.documents_pieces,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []
