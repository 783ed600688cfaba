"""Tests for language identification, evaluated on held-out documents."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmill.llm import queries
from barmill.llm.language import (
    detect_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    documents,
    make_edge_case_documents,
    random_text,
)

# Synthetic languages with real language codes. Alphabets within a family differ by one letter.
ALPHABETS = {
    "da": "abcdeæ",
    "nb": "abcdeø",
    "sv": "abcdeä",
    "es": "mnopqñ",
    "pt": "mnopqã",
    "xx": "stuvwx",
}


def make_labelled_df(spark):
    rows = [
        (lang, random_text(40, seed, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, (None, "abc"), ("zz", None), ("zz", "123")], "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark), sample_size=240)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_distinguishes_languages_within_family(model):
    assert model.families.classes == ("germanic", "other", "romance")
    assert [len(model.within[family].weights) for family in model.families.classes] == [
        3,
        0,
        1,
    ]
    predictions = model.predict(
        pa.array([random_text(30, 99, letters) for letters in ALPHABETS.values()])
    )
    assert predictions.field("lang_pred").to_pylist() == list(ALPHABETS)


def test_prediction_uses_full_text_and_ignores_other_rows_in_batch(model):
    mostly_spanish = random_text(2000, 1, ALPHABETS["da"]) + random_text(
        60_000, 2, ALPHABETS["es"]
    )
    texts = [random_text(3, 3, ALPHABETS["sv"]), mostly_spanish, "ñ"]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions[1]["lang_pred"] == "es"
    assert batch_predictions == [
        pytest.approx(model.predict(pa.array([text]))[0].as_py()) for text in texts
    ]


def test_training_is_independent_of_partitioning_and_duplicates(spark, model):
    retrained_model = train_language_model(
        make_labelled_df(spark).union(make_labelled_df(spark)).repartition(5),
        sample_size=240,
    )
    assert (retrained_model.families.weights == model.families.weights).all()


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = make_edge_case_documents()
    predictions = detect_languages(documents(spark, rows), model).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        rows
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in ALPHABETS
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    rows = [
        (1, random_text(50, 77, ALPHABETS["da"])),
        (2, random_text(50, 77, ALPHABETS["es"])),
        (3, None),
        (4, "漢字" * 50),
    ]
    assert to_multiset(
        filter_by_language(documents(spark, rows), model)
    ) == to_multiset(documents(spark, rows[:2]))
    assert to_multiset(
        filter_by_language(documents(spark, rows), model, wanted=["es"])
    ) == to_multiset(documents(spark, rows[1:2]))


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (None, None)]])
def test_predicts_undetermined_without_training_labels(spark, folder, rows):
    result_df = queries.document_languages(
        spark, write_data_dir(folder, documents=make_document_table(rows))
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, False, "und", 0) for doc_id, _ in rows
    )
