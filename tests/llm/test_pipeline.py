"""End-to-end and per-stage tests for the corpus pipeline, including edge-case input."""

import random

import pytest

import corpus_pipeline
from arcwise.llm import stages
from arcwise.llm.tables import read_corpus_table
from arcwise.session import create_small_df
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text
from tests.support import assert_same_rows, list_scratch_entries

CLEAN, TOXIC = range(60), range(60, 80)
NO_LETTERS, COPY, NEAR_COPY, LEAKY = range(80, 84)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with a test case for each stage. The toxic word and password are synthetic."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 60) for _ in CLEAN] + [
        f"{random_text(rng, 60)} zork" for _ in TOXIC
    ]
    texts += [
        "12 34 !!",
        texts[0],
        f"{texts[1]} bade",
        f"{random_text(rng, 60)} password=madeup1",
    ]
    docs = make_documents(spark, texts, langs=["aa"] * len(texts))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC)) for n in range(0, 80, 2)]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_only_clean_redacted_documents_are_packed(spark, planted):
    scratch_before = list_scratch_entries(spark)
    packed = corpus_pipeline.run(spark, planted)
    assert len(list_scratch_entries(spark) - scratch_before) == 1

    docs = read_corpus_table(spark, planted, "documents")
    expected_docs = docs.filter(docs.doc_id.isin(*CLEAN, LEAKY))
    expected_docs = expected_docs.selectExpr(
        "doc_id", "replace(text, 'password=madeup1', '[SECRET]') AS text"
    )
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        stages.build_training_pieces(expected_docs),
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("toxicity", 0), ("language_id", 5), ("jaccard_join", 1), ("secret_scan", 0)],
)
def test_stage_preserves_columns_of_edge_case_rows(spark, planted, name, dropped):
    docs = make_edge_case_documents(spark)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, planted)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert len(rows) == docs.count() - dropped
    assert {(row.score, row.secrets, row._row) for row in rows} == {("extra",) * 3}


def test_packs_all_edge_case_rows(spark, planted):
    docs = make_edge_case_documents(spark)
    assert (
        stages.pack_sequences(spark, docs, planted).filter("piece = 0").count()
        == docs.count()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, planted, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, make_documents(spark, []), planted
    ).isEmpty()


def test_language_filter_drops_noise_but_keeps_mislabelled_and_unlabelled_rows(
    spark, planted
):
    rng = random.Random(1)
    syllables = {"aa": "ba de fi", "bb": "ký žu ře", "cc": "th ou st"}
    langs = [*syllables] * 10
    texts = [random_text(rng, 50, syllables[lang]) for lang in [*langs, "aa", "aa"]]
    labels = [*langs, "bb", None, None, "aa"]
    docs = make_documents(spark, [*texts, "qqq xxx 漢字", None], langs=labels)
    filtered_docs = stages.remove_unidentified(spark, docs, planted)
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(range(32))


def test_redaction_updates_character_count(spark, planted):
    docs = make_documents(spark, ["my token: madeup1 here", "clean", None])
    result = stages.redact_secrets(spark, docs, planted).select("text", "n_chars")
    assert_same_rows(result, [("my [SECRET] here", 16), ("clean", 5), (None, None)])
