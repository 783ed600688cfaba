"""End-to-end tests for the document-to-sequence pipeline, using synthetic duplicates."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barmill.llm.queries import WORD_VOCABULARY
from barmill.llm.tokens import ID_TYPE, read_vocabulary
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    replace_words,
    random_text,
)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input as an Arrow table, keyed by stage name."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs_df, sf_dir):
            captured_inputs[name] = docs_df.toArrow()
            return stage(spark, docs_df, sf_dir)

        return name, capture_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_each_stage_receives_previous_stage_output(spark, folder, stage_inputs):
    passage = random_text(60, 100)
    prefix = random_text(80, 101)
    suffix = random_text(80, 102)
    clean_rows = [
        *((i, random_text(200, i)) for i in range(20)),
        (None, random_text(90, 50)),
        (20, random_text(9000, 51)),
    ]
    no_language_rows = [(30, None), (31, ""), (32, "12 34 !!")]
    exact_duplicates = [
        (40, clean_rows[0][1].replace(" ", "\t ")),
        clean_rows[1],
        (None, clean_rows[2][1]),
    ]
    near_duplicates = [
        (50, replace_words(clean_rows[3][1], 2, 0)),
        (51, replace_words(clean_rows[3][1], 3, 1)),
    ]
    shared_passage_rows = [(60, f"{prefix}({passage}"), (61, f"{passage}){suffix}")]
    table = make_document_table(
        clean_rows
        + no_language_rows
        + exact_duplicates
        + near_duplicates
        + shared_passage_rows
    )
    table = table.set_column(2, "lang", pa.array([None, *["en"] * (len(table) - 1)]))

    pieces = corpus_pipeline.run(
        spark, write_data_dir(folder, documents=table)
    ).collect()

    def get_input_rows(stage):
        assert stage_inputs[stage].schema.equals(table.schema)
        return to_multiset(
            (row["doc_id"], row["text"]) for row in stage_inputs[stage].to_pylist()
        )

    deduplicated_rows = [*clean_rows, (60, f"{prefix}("), (61, f"){suffix}")]
    assert get_input_rows("exact_dedup") == to_multiset(
        clean_rows + exact_duplicates + near_duplicates + shared_passage_rows
    )
    assert get_input_rows("ngram_jaccard_join") == to_multiset(
        clean_rows + near_duplicates + shared_passage_rows
    )
    assert get_input_rows("suffix_array_dedup") == to_multiset(
        clean_rows + shared_passage_rows
    )
    assert get_input_rows("packing") == to_multiset(deduplicated_rows)
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_inputs["packing"].to_pylist()
    )
    tokenizer = Tokenizer.from_str(read_vocabulary(WORD_VOCABULARY))
    for doc_id, text in deduplicated_rows:
        ids = b"".join(
            ids
            for _, ids in sorted(
                (piece.start, piece.ids) for piece in pieces if piece.doc_id == doc_id
            )
        )
        assert np.frombuffer(ids, ID_TYPE).tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_input_produces_no_pieces(spark, folder):
    assert corpus_pipeline.run(
        spark, write_data_dir(folder, documents=make_document_table([]))
    ).isEmpty()
