"""Per-stage and end-to-end tests for the corpus pipeline."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, with_conflicting_columns
from tillstream.sources.folders import materialize


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet").merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, medium_dir, labelled
):
    def get_texts(quality, toxic):
        matches = labelled.query(
            f"quality == {quality} and toxic == {toxic} and lang == 'en' and n_chars > 1500"
        )
        return matches["text"].drop_duplicates().tolist()

    first, second, third = get_texts(1, 0)[:3]
    passage = " ".join(first.split()[20:80])
    # The near-duplicate and the copied passage are synthetic.
    texts = [
        first,
        second,
        get_texts(0, 0)[0],
        get_texts(1, 1)[0],
        first,
        f"{second} Indeed.",
        f"{third}\n{passage}",
    ]
    docs = make_docs_df(spark, enumerate(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_ids_by_stage = [[0, 1, 3, 4, 5, 6], [0, 1, 4, 5, 6], [0, 1, 6], [0, 1, 6]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, medium_dir), "stage")
        assert_rows_equal(docs.select("doc_id"), zip(expected_ids))
    assert_rows_equal(
        docs,
        [
            (doc_id, text, len(text))
            for doc_id, text in ((0, first), (1, second), (6, f"{third}\n"))
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, small_dir, name, stage
):
    docs = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_ROWS),
        "score",
        "n_words",
        "component_id",
        "offset",
    )
    result = stage(spark, docs, small_dir)
    actual_ids = {row.doc_id for row in result.collect()}
    if name == "packing":
        assert actual_ids == {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    else:
        assert result.dtypes == docs.dtypes and result.exceptAll(docs).isEmpty()
    assert_rows_equal(stage(spark, docs.limit(0), small_dir), [])


def test_full_pipeline_packs_only_clean_documents(spark, medium_dir, labelled):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, medium_dir).collect()
    }
    unique_docs = (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .sort_values("doc_id")
        .drop_duplicates("text")
    )
    assert packed_ids <= set(unique_docs["doc_id"])
    rows = labelled[labelled["doc_id"].isin(unique_docs["doc_id"])]
    retention_rate = (
        rows["doc_id"]
        .isin(packed_ids)
        .groupby((rows["quality"] == 1) & (rows["toxic"] == 0))
        .mean()
    )
    assert retention_rate[False] < 0.02 and retention_rate[True] > 0.9


def test_resumes_from_last_checkpoint_after_write_failure(
    spark, small_dir, output, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.where("raise_error('power cut') IS NULL")

    expected = (
        corpus_pipeline.run(spark, small_dir).drop("sequence_id", "offset").collect()
    )
    real_stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:3] + failing_stages[3:])
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run_with_checkpoints(spark, small_dir, output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + real_stages[3:])
    assert_rows_equal(
        corpus_pipeline.run_with_checkpoints(spark, small_dir, output).drop(
            "sequence_id", "offset"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="use a new folder"):
        corpus_pipeline.run_with_checkpoints(spark, "other tables", output)
