"""Test the FM-index and benchmark decontamination against brute-force and SQL references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.decontamination import remove_contamination, find_contamination
from offblock.llm.fm_index import FMIndex, suffix_array
from offblock.llm.queries import CONTAMINATION_SQL, contamination_report
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    plan_of,
    generate_random_text,
    table,
    add_conflicting_columns,
    split_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.lists(st.integers(-1, 9), min_size=1, max_size=4), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(symbols, patterns, sample_rate):
    text = [*symbols, 0]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )

    padded = np.array([[*pattern, -1, -1, -1][:4] for pattern in patterns])
    lengths = np.array([len(pattern) for pattern in patterns])
    matches = FMIndex(np.array(text), sample_rate).find(padded, lengths)
    assert sorted(zip(*matches)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


def brute_force_overlap(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(ngram_size, len(item))
        ngrams = [
            item[start : start + size] for start in range(len(item) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions |= set(range(start, start + size))
                item_ids |= {str(item_id)} - {"None"}
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 250}])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(1)
    fragments = ["a ", "B,", "b\n", "É-", "é ", "c\0", "😀 ", "7_", "d", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "?!"]
    items = [
        (n, "".join(rng.choices(fragments, k=rng.randint(3, 9)))) for n in range(12)
    ]
    items += [
        items[3],
        (3, "b b b"),
        (None, "a a"),
        (20, None),
        (21, ""),
        (22, "..."),
        (23, "É"),
    ]

    result_df = find_contamination(
        make_documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), 3, **sizes
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [brute_force_overlap(text, items, 3) for text in texts]


def test_merges_overlapping_hits_into_spans_of_original_text(spark):
    docs_df = make_documents(
        spark, ["Ünï one, TWO three! four é one two three", "one two", "three four"]
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "one two three four")])
    rows = (
        remove_contamination(find_contamination(docs_df, benchmark_df, 3))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].hit_spans == [(4, 24, 1, 4), (27, 40, 6, 3)]
    assert [row.text for row in rows] == ["Ünï  é ", "one two", "three four"]


def test_annotates_edge_case_rows_and_preserves_input_columns(spark):
    leaked_text = generate_random_text("leak", 12)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, f"{generate_random_text('long', 900_000)} {leaked_text}"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "n_hit", "hit_spans"
    )
    result_df = find_contamination(
        docs_df,
        add_conflicting_columns(table(spark, BENCHMARK_SCHEMA, [(5, leaked_text)])),
    )
    assert set(result_df.columns) == {*docs_df.columns, "n_words", "item_ids"}
    assert (
        result_df.select("n_hit", "item_ids", "doc").collect()
        == [(12, ["5"], "extra")] * 4
    )


def test_invalid_utf8_bytes_count_as_word_characters(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, concat('a ', string(X'FF'), ' b') AS text")
    row = (
        find_contamination(docs_df, table(spark, BENCHMARK_SCHEMA, [(1, "b")]))
        .drop("text")
        .first()
    )
    assert (row.n_words, row.n_hit) == (3, 1)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    empty_benchmark_df, single_item_df = (
        table(spark, BENCHMARK_SCHEMA, rows) for rows in ([], [(1, "a")])
    )
    assert find_contamination(make_documents(spark, []), single_item_df).collect() == []
    result_df = find_contamination(
        make_documents(spark, ["a b", None]), empty_benchmark_df
    ).orderBy("doc_id")
    assert result_df.select("n_words", "n_hit", "item_ids").collect() == [
        (2, 0, []),
        (0, 0, []),
    ]


def test_report_matches_sql_without_shuffle(spark, medium_dir):
    report_df = contamination_report(spark, medium_dir)
    assert "Exchange" not in plan_of(report_df)
    assert report_df.filter("contaminated").count() > 0
    assert_matches_sql(report_df, CONTAMINATION_SQL, medium_dir)
