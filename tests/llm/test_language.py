"""Tests for language identification: held-out accuracy, false-positive correction, edge cases."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from millwright.llm.language import (
    LanguageFilters,
    identify_language,
    filter_known_languages,
    learn_languages,
)
from millwright.llm.queries import predicted_languages
from tests.compare import assert_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    make_documents,
    write_table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the wheel of the mill turns with the water"
GERMAN = "das Rad der Mühle dreht sich mit dem Wasser"


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = (
        predicted_languages(spark, folder)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(held_out) > 250 and held_out.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mislabelled = docs.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    predictions = predicted_languages(spark, write_table(mislabelled, tmp_path))
    assert_rows(predictions, predicted_languages(spark, folder))


def test_coverage_corrects_for_false_positives_in_saturated_filter():
    noise = np.random.default_rng(0).integers(2**63, size=600_000)
    filters = LanguageFilters.of({"noise": noise})
    text = "".join(Random(0).choices([chr(0x4E00 + n) for n in range(9000)], k=20_000))
    assert filters.false_positive_rates[0] > 0.5
    assert filters.coverage(pa.array([text]))[0][0, 0] == pytest.approx(0, abs=0.02)


def test_supports_more_than_eight_languages(spark):
    docs = make_df(
        spark, LABELLED_SCHEMA, [(letter * 4, letter) for letter in ascii_lowercase]
    )
    predictions = identify_language(docs, learn_languages(docs))
    assert predictions.where("lang = lang_pred AND score > 0.99").count() == 26


def test_handles_edge_case_rows(spark):
    training_rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        (GERMAN, None),
    ]
    filters = learn_languages(
        with_clashing_columns(make_df(spark, LABELLED_SCHEMA, training_rows))
    )
    assert filters.languages == ("en", "de")
    known = [
        (GERMAN.upper(), "de"),
        *[("the water mill", "en")] * 2,
        (f"{GERMAN} " * 9000, "de"),
    ]
    unknown = [
        (None, "und"),
        ("", "und"),
        ("12 ... 😀", "und"),
        ("водяная мельница", "en"),
    ]
    docs = with_clashing_columns(
        make_df(spark, LABELLED_SCHEMA, known + unknown), "score", "lang_pred"
    )
    predictions = identify_language(docs, filters)
    assert_rows(predictions.select("text", "lang_pred"), known + unknown)
    assert_clashing_columns_intact(predictions)
    filtered = filter_known_languages(docs, filters)
    assert_rows(
        filtered.select("text", "lang", "score"), [(*row, "score") for row in known]
    )


def test_empty_training_set_drops_only_texts_without_letters(spark):
    filters = learn_languages(make_df(spark, LABELLED_SCHEMA, []))
    docs = make_documents(spark, [ENGLISH, "1", None])
    predictions = identify_language(docs, filters)
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0.0)] * 3)
    assert_rows(filter_known_languages(docs, filters), [(0, ENGLISH)])
    assert identify_language(make_documents(spark, []), filters).isEmpty()
