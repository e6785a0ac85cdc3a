"""Language identification and quality scores on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trialspark.llm.language_id import fit_language_model, identify_language, language_familiarity
from trialspark.llm.quality import fit_quality_model, quality_score

WORDS = {
    "en": "the of and river stone house with letters through bright morning they walked".split(),
    "de": "der und nicht straße über schön haus mit worten durch hellen morgen sie ging".split(),
}


def _prose(language: str, seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[language], k=words))


def test_language_of_held_out_texts_nulls_and_texts_without_letters(spark):
    rows = [(i, _prose(lang, i), lang, "x") for i in range(80) for lang in ("en", "de")] + [(900, None, "en", "x"), (901, "text", None, "x")]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    texts = [_prose("en", 1000), _prose("de", 1001), None, "", "12 34 .", _prose("de", 1002, 40_000)]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [r["f"] for r in asked.select("doc_id", identify_language(F.col("text"), model).alias("f")).orderBy("doc_id").collect()]
    assert [f["language"] for f in found] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= f["score"] <= 1 for f in found)


def test_without_labelled_rows_no_language_is_known(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_language_model(empty)
    asked = spark.createDataFrame([("some text",)], "text string")
    assert asked.select(identify_language(F.col("text"), model)["language"]).collect()[0][0] == "und"


def test_quality_separates_prose_from_repetition_and_scores_every_row(spark):
    rows = [(i, _prose("en", i), 1) for i in range(150)]
    rows += [(i + 500, " ".join([random.Random(i).choice(WORDS["en"])] * 40), 0) for i in range(150)] + [(999, None, 1), (998, "x", None)]
    model = fit_quality_model(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    texts = [(0, _prose("en", 7000)), (1, "morning " * 50), (2, None), (3, ""), (4, _prose("en", 7001, 50_000))]
    asked = spark.createDataFrame(texts, "doc_id long, text string")
    scores = [r[1] for r in asked.select("doc_id", quality_score(F.col("text"), model)).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and scores[4] > 0.5
    assert all(0 <= s <= 1 for s in scores) and scores[2] == scores[3]


def test_quality_without_labels_is_undecided(spark):
    model = fit_quality_model(spark.createDataFrame([], "doc_id long, text string, quality int"))
    assert spark.createDataFrame([("a b",)], "text string").select(quality_score(F.col("text"), model)).collect()[0][0] == 0.5


def test_texts_in_other_languages_look_unfamiliar(spark):
    # Sentences made up for the test; the model sees only English and German ones.
    english = ["the river runs past the old mill and the garden", "a child reads the letter near the open window"]
    german = ["der fluss fliesst an der alten muehle vorbei", "ein kind liest den brief am offenen fenster"]
    rows = [(i, texts[i % 2], name) for i in range(40) for texts, name in ((english, "en"), (german, "de"))]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [english[0], "the old garden runs past the window", "rzeka plynie obok starego mlyna", "Σε ένα χωριό", None, "", "12 34", "x " * 50_000]
    found = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", language_familiarity(F.col("text"), model).alias("share"))
    share = dict(map(tuple, found.collect()))
    assert share[0] == 1 and share[1] > 0.75
    assert max(share[i] for i in range(2, 8)) < 0.5
