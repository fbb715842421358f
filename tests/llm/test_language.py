"""Tests for language identification against a per-word reference scorer and held-out documents."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pytest
import regex

from arcwise.llm import language
from arcwise.llm.language import LanguageSettings, fit_languages, identify_languages
from arcwise.llm.queries import language_predictions
from arcwise.llm.tables import read_corpus_table
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ba de fi go an", "bb": "ký žu ře an de", "cc": "th ou st ng fi"}
SETTINGS = LanguageSettings(longest_gram=3, min_share=0.004)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [(lang, random_text(rng, 60, SYLLABLES[lang])) for lang in [*SYLLABLES] * 9]


@pytest.fixture(scope="module")
def model(spark, training):
    langs, texts = zip(
        *training, (None, "unlabelled words"), ("dd", None), ("ee", "123")
    )
    return fit_languages(make_documents(spark, texts, langs=langs), SETTINGS)


def extract_words(text):
    tokens = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    return [token for token in tokens if regex.search(r"\p{L}", token)]


def extract_features(word, n):
    return [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]


def gains_by_feature(training):
    counts = defaultdict(Counter)
    gains = defaultdict(dict)
    for lang, text in training:
        for n in range(4):
            counts[lang, n].update(
                feature
                for word in extract_words(text)
                for feature in extract_features(word, n)
            )
    for (lang, n), feature_counts in counts.items():
        for feature, count in feature_counts.items():
            if (frequency := count / feature_counts.total()) >= SETTINGS.min_share:
                gains[n, feature][lang] = math.log(frequency * 10 / SETTINGS.min_share)
    return dict(gains)


def word_score(word, lang, gains):
    for n in (0, 3, 2, 1):
        if matches := [
            gains[n, feature]
            for feature in extract_features(word, n)
            if (n, feature) in gains
        ]:
            return fmean(lang_gains.get(lang, 0) for lang_gains in matches)
    return 0


def test_scores_match_per_word_backoff_reference(spark, training, model):
    rng = random.Random(1)
    gains = gains_by_feature(training)
    texts = [
        random_text(rng, n, syllables).title()
        for syllables in SYLLABLES.values()
        for n in (1, 40)
    ]
    texts += ["bade, KÝŽU; thou!", "xbx", "qqq 漢字"]
    for row in identify_languages(make_documents(spark, texts), model).collect():
        words = extract_words(row.text)
        mean_scores = {
            lang: fmean(word_score(word, lang, gains) for word in words)
            for lang in SYLLABLES
        }
        best_lang = max(mean_scores, key=mean_scores.get)
        assert row.lang_pred == best_lang
        probability = math.exp(mean_scores[best_lang]) / sum(
            map(math.exp, mean_scores.values())
        )
        assert row.score == pytest.approx(probability)


def test_predictions_are_independent_of_batch_size(training, model, monkeypatch):
    texts = pa.array([None, *(text for _, text in training)])
    expected = model.predict(texts)
    monkeypatch.setattr(language, "MAX_WORD_SCORES", 10)
    assert model.predict(texts) == expected


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_edge_case_documents(spark)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if extract_words(row.text):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(spark, ["same words"] * 2, langs=["zz", "yy"])
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("yy", 0.5)}


def test_handles_empty_input(spark):
    empty_docs = make_documents(spark, [])
    empty_model = fit_languages(empty_docs)
    assert identify_languages(empty_docs, empty_model).isEmpty()
    assert (
        identify_languages(make_documents(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_query_accuracy_on_held_out_documents(spark, medium_tables):
    docs = read_corpus_table(spark, medium_tables, "documents")
    held_out = language_predictions(spark, medium_tables).filter("held_out")
    rows = held_out.join(docs, "doc_id").collect()
    assert fmean(row.lang_pred == row.lang for row in rows) >= 0.97
