"""Test language ID accuracy, rejection, and Kneser-Ney scores against a recursive reference."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from offblock.llm.language_id import fit_language_model, identify_language
from offblock.llm.queries import language_predictions
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_random_text,
    table,
    add_conflicting_columns,
)

ALPHABETS = {"north": "aeiklmnst", "south": "aeiklmoru", "east": "가나다라마바사"}
TRAINING = [
    (n, generate_random_text(n, 40 + n, ALPHABETS[lang]), lang)
    for n in range(60)
    for lang in ALPHABETS
]
EDGE_CASE_ROWS = [
    (None, "Stein, 12 ÄLM!", "north"),
    (1, None, "west"),
    (2, "42", "west"),
    (3, "no lang"),
]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, TRAINING + EDGE_CASE_ROWS * 2)
    return fit_language_model(add_conflicting_columns(docs_df, "gram", "is_spared"))


def char_ngrams(text):
    padded = "^^^" + re.sub(r"[\W\d_]+", " ", f"{text.lower()} ")
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_cross_entropy(training_texts, text):
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in char_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2.0**-16
        order_counts = counts[len(ngram)]
        successor_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        backoff = discount * len(successor_counts) * probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff) / sum(
            successor_counts
        )

    return -np.mean([math.log2(probability(ngram)) for ngram in char_ngrams(text)])


def test_cross_entropy_matches_reference_kneser_ney(spark, model):
    texts = [
        " (Mist) in Älm, qq",
        "a",
        generate_random_text("new", 9, ALPHABETS["east"]),
        "our rum",
    ]
    rows = (
        identify_language(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    texts_by_lang = {
        lang: [row[1] for row in TRAINING + EDGE_CASE_ROWS * 2 if lang in row]
        for lang in ALPHABETS
    }
    for text, row in zip(texts, rows):
        cross_entropy, lang = min(
            (reference_cross_entropy(texts_by_lang[lang], text), lang)
            for lang in texts_by_lang
        )
        assert (row.cross_entropy, row.best_lang) == (
            pytest.approx(cross_entropy),
            lang,
        )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    alphabets = ALPHABETS | {"und": "aeixyzqw"}
    lengths = range(8, 200, 8)
    rows = [
        (n, generate_random_text(-n, n, alphabets[lang]), lang)
        for n in lengths
        for lang in alphabets
    ]
    predictions = identify_language(
        table(spark, DOCUMENTS_SCHEMA, rows), model
    ).collect()
    assert all(
        row.language == row.lang and row.best_lang in ALPHABETS for row in predictions
    )


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, model):
    long_text = f"{generate_random_text(1, 200_000, ALPHABETS['north'])} {generate_random_text(2, 600_000, ALPHABETS['south'])}"
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, "12 + 😀"),
        (4, "𝒜"),
        (5, "mist"),
        (5, "mist"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "language", "confidence"
    )
    predictions = (
        identify_language(docs_df, model).drop("text").orderBy("doc_id").collect()
    )
    assert [
        (row.best_lang, row.language, row.confidence) for row in predictions[1:4]
    ] == [("und", "und", 0)] * 3
    assert [row.best_lang for row in (predictions[0], *predictions[5:])] == [
        "south",
        "north",
        "north",
    ]
    assert (
        predictions[4].best_lang in ALPHABETS
        and 1 / 3 <= predictions[4].confidence <= 1
    )


def test_pruned_model_stays_normalized_and_breaks_ties_alphabetically(spark):
    text = generate_random_text("twin", 500, "abcde")
    pruned_model = fit_language_model(
        table(spark, DOCUMENTS_SCHEMA, [(1, text, "b"), (2, text, "a")]), 300
    )
    context = int.from_bytes("abc".encode("utf-16-be")) << 16
    assert pruned_model.models["a"].probabilities(
        context + np.arange(2**16)
    ).sum() == pytest.approx(1)
    row = identify_language(make_documents(spark, ["bad"]), pruned_model).first()
    assert (row.best_lang, row.confidence) == ("a", 0.5)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(make_documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(make_documents(spark, []))
    assert (
        identify_language(make_documents(spark, ["text"]), untrained_model)
        .first()
        .language
        == "und"
    )


def test_report_meets_held_out_accuracy_target(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = (
        language_predictions(spark, medium_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.05
    assert all(0 <= row.score <= 1 for row in rows)
