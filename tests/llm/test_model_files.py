"""Tests that models and indexes produce identical results after a save/load round trip."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from tillstream.llm import language_id, model_files, neighbours, quality, toxicity
from tillstream.llm.model_files import load_index, load_model, save_index, save_model
from tillstream.llm.queries import read_table

MODELS = {
    "toxicity": (toxicity.fit_toxicity, toxicity.score_toxicity),
    "quality": (quality.fit_quality, quality.score_quality),
    "language": (
        lambda docs, labels: language_id.fit_language_model(docs, steps=5),
        language_id.identify_language,
    ),
}


@pytest.mark.parametrize(
    "has_examples", [True, False], ids=["trained", "without examples"]
)
@pytest.mark.parametrize("kind", MODELS)
def test_loaded_model_produces_identical_scores(
    spark, small_dir, output, kind, has_examples
):
    (fit, score), docs = MODELS[kind], read_table(spark, small_dir, "documents")
    model = fit(
        docs if has_examples else docs.limit(0), read_table(spark, small_dir, "labels")
    )
    save_model(spark, model, output)
    df = (
        docs.select("doc_id", "text")
        .union(make_docs_df(spark, EDGE_CASE_ROWS))
        .coalesce(1)
    )
    assert (
        score(df, load_model(spark, output)).drop("text").collect()
        == score(df, model).drop("text").collect()
    )


@pytest.mark.parametrize("count", [0, 200])
def test_loaded_index_returns_identical_neighbours(spark, small_dir, output, count):
    vectors = read_table(spark, small_dir, "embeddings").limit(count)
    index = neighbours.build_index(vectors)
    save_index(index, output)
    before, after = (
        neighbours.search(idx, vectors, 3).collect()
        for idx in (index, load_index(spark, output))
    )
    assert sorted(before) == sorted(after) and len(after) == 3 * count


def test_rejects_model_overwrite_and_format_version_mismatch(
    spark, output, monkeypatch
):
    save_model(spark, language_id.LanguageModel((), None), output)
    with pytest.raises(FileExistsError):
        save_model(spark, language_id.LanguageModel((), None), output)
    monkeypatch.setattr(model_files, "FORMAT", model_files.FORMAT + 1)
    with pytest.raises(ValueError, match="fit it again"):
        load_model(spark, output)
