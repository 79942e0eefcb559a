"""Test the CRF against brute-force enumeration and toxicity scores against held-out labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import crf
from offblock.llm.queries import toxicity_scores
from offblock.llm.toxicity import fit_toxicity_model, score_toxicity
from offblock.llm.words import Words
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    plan_of,
    generate_random_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults: two fixed words and a stem that takes an arbitrary suffix.
INSULTS = "zorkwit", "vexjaw", "kwyj{}"


def make_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_random_text(seed, n_words).split()
    for _ in range(3):
        words.insert(
            rng.randrange(n_words),
            rng.choice(INSULTS).format(generate_random_text(rng.random(), 1)),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n, 80) if n % 4 == 0 else generate_random_text(n, 80)
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 0), (1, 0), (None, 1), (2, None), (200, 1), (201, 0), (999, 1)]
    docs = add_conflicting_columns(
        make_documents(spark, [*texts, None, ""]), "toxic", "is_toxic"
    )
    return fit_toxicity_model(
        docs,
        add_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text", "spans"),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(8)
    sequences = [rng.normal(-1, 3, size) for size in rng.integers(1, 10, 120)]
    expected, log_partition = [], 0
    for scores in sequences:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        weights = np.exp(
            tags @ scores + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        expected += list(weights @ tags / weights.sum())
        log_partition += np.log(weights.sum())
    has_next = np.concatenate(
        [np.arange(len(scores))[::-1] > 0 for scores in sequences]
    )
    forward, odds = crf.forward_backward(np.concatenate(sequences), coupling, has_next)
    assert odds / (1 + odds) == pytest.approx(expected)
    assert np.log1p(forward).sum() == pytest.approx(log_partition)


def test_learns_context_dependent_toxicity_from_span_annotations(spark):
    texts = [
        f"é {generate_random_text(n, 5)} utter {'zorkwit' if n % 5 == 0 else 'calm'} é"
        for n in range(200)
    ]
    annotations = [
        [{"start": t.index("utter"), "end": len(t) - 2}] * ("zork" in t) for t in texts
    ]
    rows = [(n, len(spans), spans) for n, spans in enumerate(annotations)]
    labels = table(
        spark, f"{LABELS_SCHEMA}, marks array<struct<start: long, end: long>>", rows
    )
    fitted_model = fit_toxicity_model(make_documents(spark, texts), labels, "marks")
    predictions = fitted_model.judge(
        pa.array(["né utter Zorkwit!", "an utter", "zorkwit", "utter joy"])
    )
    spans = [
        [(s["start"], s["end"]) for s in doc_spans]
        for doc_spans in predictions.field(1).to_pylist()
    ]
    assert spans == [[(3, 16)], [], [(0, 7)], []]


def test_learns_toxic_spans_from_document_labels(spark, model):
    texts = [
        make_toxic_text(-n, 20 * n) if n % 2 else generate_random_text(-n, 20 * n)
        for n in range(1, 21)
    ]
    scored_df = score_toxicity(make_documents(spark, texts), model)
    assert "Exchange" not in plan_of(scored_df)
    for row in scored_df.collect():
        flagged_words = " ".join(
            row.text[start:end] for start, end in row.toxic_spans
        ).split()
        assert flagged_words == [word for word in row.text.split() if word[0] in "zvk"]
        assert (row.toxicity >= 0.7) == bool(flagged_words)


def test_scores_edge_case_rows_and_finds_insult_at_end_of_long_text(spark, model):
    long_text = f"{generate_random_text('long', 900_000)} zorkwit"
    rows = [(None, "vexjaw"), (1, None), (2, ""), (2, ""), (3, "?"), (4, long_text)]
    docs = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "toxicity", "toxic_spans"
    )
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    results = scored_df.orderBy("doc_id").select("toxicity", "toxic_spans").collect()
    assert results[0].toxic_spans == [(0, 6)] and results[1:5] == [(0, [])] * 4
    assert results[5].toxic_spans[-1] == (len(long_text) - 7, len(long_text))


def test_long_benign_text_is_not_toxic(model):
    words = Words(pa.array([generate_random_text("harmless", 500_000)]))
    assert model.tagger.marginals(words).max() < 0.5
    assert (
        model.judge(pa.array([generate_random_text("harmless", 500_000)]))[0][
            "toxicity"
        ].as_py()
        < 0.3
    )


@pytest.mark.parametrize("labels, highest", [([], 0.5), ([(0, 0), (1, 0)], 0.3)])
def test_model_trained_without_toxic_examples_rejects_nothing(spark, labels, highest):
    docs = make_documents(spark, ["some words", "more words"])
    fitted_model = fit_toxicity_model(docs, table(spark, LABELS_SCHEMA, labels))
    assert all(
        row.toxicity <= highest for row in score_toxicity(docs, fitted_model).collect()
    )
    assert score_toxicity(make_documents(spark, []), fitted_model).collect() == []


def test_report_recall_and_false_positive_rate_on_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, medium_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01
