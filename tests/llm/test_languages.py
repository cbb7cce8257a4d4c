"""Language identification: held-out accuracy on the sample, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerfleet.llm.language_id import SLOTS, LanguageModel, fit_languages, identify_language, ngram_counts


def test_held_out_documents_are_told_apart_and_kept(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = fit_languages(docs.filter("doc_id % 4 <> 2"))
    found = identify_language(docs.filter("doc_id % 4 = 2"), model)
    right, rejected, total = found.agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if("rejected"), F.count("*")
    ).first()
    assert right / total > 0.98
    assert rejected == 0


@pytest.mark.parametrize("wrong_labels", [0, 1])
def test_texts_in_languages_without_labels_are_rejected_and_short_known_ones_kept(spark, medium_dir, wrong_labels):
    # Everyday sentences made up for the test; the sample's labels are English, German, French and Spanish.
    foreign = [
        "Сегодня утром мы пошли на рынок и купили свежие овощи, хлеб и немного сыра для ужина.",
        "Σήμερα το πρωί πήγαμε στην αγορά και αγοράσαμε φρέσκα λαχανικά, ψωμί και λίγο τυρί.",
        "Dzisiaj rano poszliśmy na targ i kupiliśmy świeże warzywa, chleb oraz trochę sera na kolację.",
        "今天早上我们去了市场，买了新鲜的蔬菜、面包和一些奶酪。",
        "오늘 아침 우리는 시장에 가서 신선한 채소와 빵을 샀습니다.",
        "Доброе утро",
    ]
    sample = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labelled = sample.filter("doc_id % 4 <> 2")
    if wrong_labels:  # one text in a hundred is Russian, whatever its label says
        russian = F.concat_ws(" ", F.lit(foreign[0]), F.lit("Потом мы вернулись домой."), F.col("doc_id"))
        labelled = labelled.withColumn("text", F.when(F.col("doc_id") % 100 == 1, russian).otherwise(F.col("text")))
    model = fit_languages(labelled)
    texts = spark.createDataFrame([(text,) for text in [*foreign, " ".join(foreign[:1] * 50)]], "text string")
    assert [row.text for row in identify_language(texts, model).filter("not rejected").collect()] == []
    starts = sample.filter("doc_id % 4 = 2").withColumn("text", F.substring("text", 1, 40))
    rejected, total = identify_language(starts, model).agg(F.count_if("rejected"), F.count("*")).first()
    assert total > 200 and rejected == 0


def test_texts_without_letters_are_unknown(spark):
    texts = [None, "", "12 .. !", "the of and the", "の", "a"]
    docs = spark.createDataFrame([(i, text, "en", 1.0) for i, text in enumerate(texts)], "doc_id int, text string, lang string, score double")
    model = fit_languages(docs.filter("doc_id = 3"))
    found = {row.doc_id: row for row in identify_language(docs, model, score="likeness").collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "en", "en"]
    assert [found[i].rejected for i in range(6)] == [True, True, True, False, True, True]
    assert all(0 <= row.likeness <= 1 for row in found.values())


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    model = fit_languages(docs)
    assert isinstance(model, LanguageModel) and model.centroids.shape == (0, SLOTS) and np.all(model.weights == 1)
    assert identify_language(docs, model).first().lang_pred == "und"
    assert identify_language(docs.limit(0), model).count() == 0


def test_every_labelled_text_counts(spark):
    texts = [(i, f"word{chr(97 + i % 26)} and others", "en") for i in range(300)] + [(300, "zyx zyx", "en")]
    docs = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    few, more = (fit_languages(rows, starting_texts=5) for rows in (docs.filter("doc_id < 300"), docs))
    slots = next(ngram_counts(pa.array(["zyx"])))[0] > 0
    assert (few.centroids[:, slots] == 0).all() and (more.weights[slots] < few.weights[slots]).all()
