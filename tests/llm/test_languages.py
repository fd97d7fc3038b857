"""Language identification: made-up sentences for the odd cases, held-out accuracy on the document table."""

import os

import pytest

from rowforge.llm import languages
from tests.conftest import data_root

# Made up for the test.
ENGLISH = "The weather is fine today and the children are playing in the garden behind the old house. "
GERMAN = "Das Wetter ist heute schön und die Kinder spielen im Garten hinter dem alten Haus am Fluss. "


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(ENGLISH + f"Number {i}", "en") for i in range(6)] + [(GERMAN, "de")] * 4 + [(None, "fr"), (ENGLISH, None), ("123", "xx")]
    return languages.learn_languages(spark.createDataFrame(rows, "text STRING, lang STRING"))


def test_only_labels_with_text_are_learned_commonest_first(learned):
    assert list(learned) == ["en", "de"]


def test_odd_texts(spark, learned):
    texts = {
        1: None, 2: "", 3: " 12 ²! \n", 4: "The children are playing", 5: "DIE KINDER SPIELEN!!", 6: (GERMAN + "\n") * 5000,
        7: "x", 8: "The children are playing",
    }
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id LONG, text STRING, language STRING")
    found = docs.select("doc_id", languages.language_column(learned).alias("f")).collect()
    got = {r.doc_id: r.f for r in found}
    assert [got[i].language for i in range(1, 9)] == ["und", "und", "und", "en", "de", "de", "en", "en"]
    assert got[4] == got[8] and all(0 <= f.score <= 1 for f in got.values())
    assert not any(got[i].clear for i in (1, 2, 3, 7)) and got[6].clear


def test_nothing_learned_means_no_language(spark):
    empty = spark.createDataFrame([], "text STRING, lang STRING")
    assert languages.learn_languages(empty) == {}
    row = spark.createDataFrame([(ENGLISH,)], "text STRING").select(languages.language_column({}).alias("f")).first()
    assert row.f.language == "und"


def test_held_out_accuracy(spark):
    base = os.path.join(data_root(), "sf0.01")
    found = languages.documents_languages(spark, base)
    labels = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    right = [r.lang_pred == r.lang for r in rows]
    assert len(rows) > 150 and sum(right) / len(right) >= 0.97
