"""Tests for hierarchical language identification (family, then language) on synthetic languages."""

import pytest
from pyspark.sql.functions import col

from snapledger.llm import plans
from snapledger.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, make_df

VOCABULARY_BY_LANGUAGE = {
    "da": VOCABULARY,
    "sv": [word.replace("e", "ä") for word in VOCABULARY],
    "nb": [word.replace("r", "rr") for word in VOCABULARY],
    "zz": ["жук", "дом", "лес", "река"],
}
LABELLED_DDL = "doc_id long, text string, lang string"
EXAMPLES = [
    (n, generate_prose(f"{lang}{n}", 60, words), lang)
    for lang, words in VOCABULARY_BY_LANGUAGE.items()
    for n in range(30)
]


def test_held_out_accuracy_is_at_least_98_percent(spark, sample_dir):
    labels = dict(collect_rows(spark, sample_dir, columns=("doc_id", "lang")))
    predictions = plans.language_predictions(spark, sample_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_distinguishes_languages_within_a_family(spark):
    model = fit_language_model(make_df(spark, EXAMPLES, LABELLED_DDL), max_examples=80)
    assert model.between.classes == ["germanic", "zz"]
    assert [len(classifier.machines) for classifier in model.within.values()] == [3, 0]
    docs = documents(
        spark,
        enumerate(
            generate_prose("new", 60, words)
            for words in VOCABULARY_BY_LANGUAGE.values()
        ),
    )
    predictions = identify_languages(docs, model).select("doc_id", "language")
    assert row_multiset(predictions) == row_multiset(enumerate(VOCABULARY_BY_LANGUAGE))


@pytest.mark.parametrize(("max_examples", "learned"), [(3_000, 3_000), (8_000, 4_030)])
def test_training_sample_is_limited_only_by_max_examples(
    spark, monkeypatch, max_examples, learned
):
    sizes = {"da": 4_000, "sv": 10, "nb": 10, "zz": 10}
    samples = []
    fit = OneVsOneClassifier.fit
    rows = [
        (n, generate_prose(f"{lang}{n}", 12, VOCABULARY_BY_LANGUAGE[lang]), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]

    def fit_spy(features, labels):
        samples.append(list(labels))
        return fit(features, labels)

    monkeypatch.setattr(OneVsOneClassifier, "fit", fit_spy)
    fit_language_model(make_df(spark, rows, LABELLED_DDL), max_examples)
    assert (len(samples[0]), samples[0].count("zz")) == (learned, 10)


def test_ignores_invalid_training_rows_and_classifies_edge_case_rows(spark):
    training_rows = [
        *EXAMPLES * 2,
        (1, "tekst", None),
        (None, None, "xx"),
        (2, "123", "yy"),
    ]
    model = fit_language_model(
        with_clashing_columns(make_df(spark, training_rows, LABELLED_DDL))
    )
    assert model.between.classes == ["germanic", "zz"]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (906, "12 + 3!"), (907, "Ж")])
    )
    predictions = identify_languages(docs, model).select(
        "doc_id", "language", col("score") == 0
    )
    assert row_multiset(predictions) == row_multiset(
        [
            *((doc_id, "und", True) for doc_id in (901, 902, 903, 906)),
            *((doc_id, "da", False) for doc_id in (904, 905, 905, None)),
            (907, "zz", False),
        ]
    )


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = fit_language_model(make_df(spark, [], LABELLED_DDL))
    assert row_multiset(
        identify_languages(documents(spark, [(1, "a")]), model)
    ) == row_multiset([(1, "und", "und", 0)])
    assert identify_languages(documents(spark, []), model).isEmpty()
