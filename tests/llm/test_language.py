"""Tests for language identification: held-out accuracy, determinism, label leakage and edge cases."""

import random

import numpy as np
import pytest

from spendcast.errors import CheckFailedError
from spendcast.llm.language import (
    one_vs_one_pairs,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from spendcast.llm.queries import identify_document_languages
from spendcast.llm.tables import load_corpus
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_dicts,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family differ in only two syllables.
SYLLABLES = {
    "da": "ska ler ned hv og af ej",
    "no": "ska ler ned hv og av ei",
    "es": "la que par os do ción ll",
    "pt": "la que par os do ção lh",
    "zz": "жи ва ко ни ст",
}


def make_sentences(seed, count_per_lang, num_words=25):
    rng = random.Random(seed)
    return [
        {
            "lang": lang,
            "text": " ".join(
                "".join(rng.choices(syllables.split(), k=2)) for _ in range(num_words)
            ),
        }
        for lang, syllables in SYLLABLES.items()
        for _ in range(count_per_lang)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        {"lang": None, "text": "ska"},
        {"lang": "xx", "text": None},
        {"lang": "xx", "text": "123"},
    ]
    return make_documents_df(
        spark,
        [
            *make_sentences(1, 60),
            *invalid_rows,
            {"doc_id": None, "lang": "da", "text": "afej"},
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(
        with_conflicting_columns(training, "sign", "place", "features"),
        sample_per_side=50,
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families == (("da", "no"), ("es", "pt"), ("zz",))
    assert len(one_vs_one_pairs(model.families)) == len(model.weights) == 3 + 2
    rows = collect_sorted_dicts(
        identify_languages(make_documents_df(spark, make_sentences(2, 40)), model)
    )
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.99 * len(rows)
    assert all(0 < row["score"] <= 1 for row in rows)


def test_model_is_independent_of_row_order(training, model):
    np.testing.assert_array_equal(
        fit_language_model(training.repartition(5), sample_per_side=50).weights,
        model.weights,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    docs_df = load_corpus(spark, sample)
    predictions_df = identify_document_languages(spark, sample)
    held_out = collect_sorted_dicts(
        predictions_df.join(docs_df, "doc_id").filter("held_out")
    )
    assert (
        sum(row["lang_pred"] == row["lang"] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )

    relabelled_df = docs_df.join(predictions_df, "doc_id").selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang"
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(
        identify_document_languages(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions_df)


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = "skaaf ejler " * 2000 + "жива кони " * 40_000
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, mixed_language_text, {"doc_id": 8, "text": "ЖИВА КОНИ"}],
        ),
        "score",
    )
    rows = collect_sorted_dicts(identify_languages(docs_df, model), "doc_id")
    undetermined = [
        (row["doc_id"], row["score"]) for row in rows if row["lang_pred"] == "und"
    ]
    assert undetermined == [(0, 0), (1, 0), (2, 0), (6, 0)]
    assert (
        collect_sorted_tuples(
            filter_identified_documents(docs_df, model, min_score=0.8).select(
                "doc_id", "lang"
            )
        )
        == [(8, "zz")] * 2
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([{"lang": "en", "text": "a"}], ("en", 1.0))],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    fitted_model = fit_language_model(make_documents_df(spark, rows))
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, ["b"]), fitted_model).select(
            "lang_pred", "score"
        )
    ) == [expected]
    assert identify_languages(make_documents_df(spark, []), fitted_model).count() == 0


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(CheckFailedError, match="too many labels"):
        fit_language_model(
            make_documents_df(
                spark, [{"lang": f"label {i}", "text": "a"} for i in range(300)]
            )
        )
