"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from hashlib import sha256

from corpus_pipeline import STAGES, run
from millwright.scratch import materialize
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    random_text,
    write_table,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    text = (
        "the wheel of the mill turns with the water of the river all day and all night"
    )
    rows = [
        *[(1, text, "en", "a", None)] * 2,
        (2, f"{text} long", "en", "b", 0),
        # Fake password used only for this test.
        (3, "the mill has password=opensesame", None, None, 0),
        (4, None, "en", "a", None),
        (5, "", "en", "a", 0),
        (6, "водяная мельница", None, "a", 0),
        (7, random_text(0, 50_000), "en", "a", 0),
        (None, "the water", "en", None, 9),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "kept", "copies"
    )
    outputs = [docs]
    for _, stage in STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    _, filtered_df, deduped_df, redacted_df, mixed_df, tokens_df = outputs

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert_rows(filtered_df.select("doc_id"), [(1,), (1,), (2,), (3,), (7,), (None,)])
    assert_rows(deduped_df.select("doc_id"), [(1,), (3,), (7,), (None,)])
    assert_rows(
        redacted_df.filter("NOT doc_id <=> 3"), deduped_df.filter("NOT doc_id <=> 3")
    )
    changed_df = redacted_df.filter("doc_id = 3").select("text", "n_chars")
    assert_rows(changed_df, [("the mill has password=[REDACTED]", 32)])
    assert_rows(mixed_df.filter("source IS NULL").select("doc_id"), [(3,), (None,)] * 2)
    digests = [
        (doc_id, sha256(body.encode()).hexdigest())
        for doc_id, body, *_ in collect_rows(mixed_df)
    ]
    assert_rows(tokens_df.select("doc_id", "decoded_sha256"), digests)
    assert_clashing_columns_intact(tokens_df)


def test_pipeline_end_to_end(spark, data_dir):
    tokens_df = run(spark, str(data_dir / "sf0.001"))
    copy_counts = [
        count for _, count in collect_rows(tokens_df.groupBy("doc_id").count())
    ]
    assert len(copy_counts) > 100 and max(copy_counts) == 2
    assert tokens_df.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(
        spark, write_table(make_df(spark, DOCUMENTS_SCHEMA, []), tmp_path)
    ).isEmpty()
