"""Test ProbMinHash, candidate verification and near-duplicate clustering against brute force."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import near_dedup, probminhash
from offblock.llm.components import connected_components
from offblock.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from offblock.llm.queries import near_duplicates
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_random_text,
    table,
    add_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(x, y):
    """Compute the exact probability Jaccard similarity, grouping identical weight pairs."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pairs.items())
        for (a, b), n in weight_pairs.items()
        if a and b
    )


def connected_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_cluster_labels(texts):
    bags = [shingles(text) for text in texts]
    pairs = combinations(range(len(bags)), 2)
    pairs = [(a, b) for a, b in pairs if bags[a].keys() & bags[b].keys()]
    edges = [
        (a, b) for a, b in pairs if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
    ]
    return connected_component_labels(len(texts), edges)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.mark.parametrize("n_repeats", [1, 2, 20])
def test_signatures_approximate_probability_jaccard(n_repeats):
    shared_prefix = generate_random_text("shared", 60)
    repeated_phrase = generate_random_text("refrain", 8)
    texts = [
        f"{shared_prefix} {repeated_phrase} {generate_random_text(1, 9)}",
        f"{shared_prefix} {f'{repeated_phrase} ' * n_repeats}",
    ]
    exact_similarity = probability_jaccard(*map(shingles, texts))
    (bags,) = probminhash.shingle_bags(pa.array(texts), 5)
    left, right = probminhash.compute_signatures(bags, 10_000)
    assert np.mean(left == right) == pytest.approx(exact_similarity, abs=0.02)
    for threshold, labels in [
        (exact_similarity, [0, 0]),
        (exact_similarity + 1e-6, [0, 1]),
    ]:
        assert list(probminhash.merge_similar(bags, np.arange(2), threshold)) == labels


def test_lsh_buckets_are_independent_of_batch_contents():
    texts = [
        generate_random_text(1, 300),
        "one",
        None,
        "...",
        generate_random_text(2, 7),
    ]
    batched_buckets = SimilarityConfig().buckets(pa.array(texts * 300)).to_pylist()
    individual_buckets = [
        SimilarityConfig().buckets(pa.array([text], pa.string()))[0].as_py()
        for text in texts
    ]
    assert batched_buckets == individual_buckets * 300
    assert [len(buckets) for buckets in individual_buckets] == [32, 32, 0, 0, 32]


def test_connected_components_match_sequential_reference(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[rng.choices(range(100, 200), k=2) for _ in range(60)],
    ]
    actual = connected_components(
        table(spark, "node long, other long", edges)
    ).collect()
    assert sorted(actual) == [
        pair
        for pair in enumerate(connected_component_labels(200, edges))
        if len({*pair}) > 1
    ]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_texts=8)]
)
def test_clusters_match_brute_force_regardless_of_block_size(spark, likeness):
    rng = random.Random(6)
    base_text = generate_random_text("base", 150)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(60)]
    texts.append(generate_random_text("drift", 150))
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [
        f"{generate_random_text('footer', 90)} {generate_random_text(n, 15 + 2 * n)}"
        for n in range(15)
    ]
    rng.shuffle(texts)
    expected = brute_force_cluster_labels(texts)
    assert 20 < len(set(expected)) < 60
    actual = sorted(
        near_duplicate_classes(make_documents(spark, texts), likeness).collect()
    )
    assert actual == [(n, label, n != label) for n, label in enumerate(expected)]


def test_non_duplicates_sharing_a_passage_are_verified_at_most_once_per_band(spark):
    texts = [
        f"{generate_random_text('quoted', 170)} {generate_random_text(n, 30)}"
        for n in range(1500)
    ]
    texts.append(f"{texts[700]} and more")
    with patch.object(
        near_dedup, "_verified", side_effect=near_dedup._verified
    ) as verify_spy:
        clusters_df = near_duplicate_classes(make_documents(spark, texts))
    assert clusters_df.filter("is_duplicate").collect() == [(1500, 700, True)]
    verification_counts = Counter(
        row.doc.id for row in verify_spy.call_args.args[0].collect()
    )
    assert (
        max(verification_counts[n] for n in range(1500) if n != 700)
        <= SimilarityConfig().n_bands
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text("long", 400_000)
    suffix = generate_random_text("tail", 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "?"),
        (5, "!"),
        (6, "Few words"),
        (6, "Few words"),
    ]
    rows += [
        (None, "few, words"),
        (7, long_text),
        (8, f"{long_text} more"),
        (9, f"{long_text} {suffix}"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "class_id", "group", "load"
    )
    cluster_rows = near_duplicate_classes(docs_df).orderBy("doc_id").collect()
    assert [row.class_id for row in cluster_rows] == [6, 1, 1, 3, 3, 5, 6, 6, 7, 7, 9]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect()) == [
        1,
        3,
        5,
        6,
        7,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_dir):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    expected = [
        docs[label].doc_id
        for label in brute_force_cluster_labels([doc.text for doc in docs])
    ]
    assert [
        row.class_id for row in sorted(near_duplicates(spark, small_dir).collect())
    ] == expected
