"""Test hash-based deduplication of lines, paragraphs and passages."""

import random

import pytest

from offblock.llm.queries import texts_without_repeated_passages
from offblock.llm.substring_dedup import (
    PARAGRAPH_SEPARATOR,
    Units,
    remove_repeated_units,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    remove_spans,
    make_documents,
    generate_random_text,
    table,
    add_conflicting_columns,
    split_words,
)


def run_substring_dedup(spark, texts, units=Units()):
    rows = (
        remove_repeated_units(make_documents(spark, texts), units)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        remove_spans(t, r.removed_spans) for t, r in zip(texts, rows)
    ]
    return [row.text for row in rows]


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(2)
    words = ["a", "A,", "é", "É", "😀", "b", "", "  ", "c!"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 5))) for _ in range(300)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 6))) for _ in range(80)]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            unit = tuple(split_words(line.lower()))
            expected[-1] += "" if unit in seen and len(unit) >= 2 else line
            seen.add(unit)
    assert (
        run_substring_dedup(spark, texts, Units(min_words=2, passage_words=None))
        == expected
    )


def test_paragraphs_match_across_line_breaks(spark):
    texts = [
        "one two\nthree\n\nfour five",
        "One\ntwo, three.\n \n\nthree two one",
        "four",
    ]
    units = Units(PARAGRAPH_SEPARATOR, min_words=1, passage_words=None)
    assert run_substring_dedup(spark, texts, units) == [
        texts[0],
        "three two one",
        "four",
    ]


def test_detects_mid_line_duplicate_passages_of_at_least_fifty_words(spark):
    passages = [generate_random_text(("passage", n), 50 + n * n) for n in range(20)]
    texts = [
        f"{generate_random_text(n, 40 + n)} {passages[n % 20]} {generate_random_text(-n - 1, n)}"
        for n in range(60)
    ]
    unique_texts = [
        f"{generate_random_text(('clean', n), 200)}\nThe end." for n in range(20)
    ]
    result = run_substring_dedup(spark, texts + unique_texts)
    assert result[:20] == texts[:20] and result[60:] == unique_texts
    for n in range(20, 60):
        assert result[n].startswith(generate_random_text(n, 40 + n)) and result[
            n
        ].endswith(generate_random_text(-n - 1, n))
        n_removed = len(split_words(texts[n])) - len(split_words(result[n]))
        assert n_removed >= max(32, len(split_words(passages[n % 20])) - 36)


def test_periodic_text_keeps_only_first_passage(spark):
    (text,) = run_substring_dedup(spark, ["ha " * 300_000])
    assert 32 <= len(split_words(text)) <= 50


def test_handles_edge_case_rows(spark):
    line = generate_random_text("line", 30)
    rows = [
        (None, line),
        (7, line),
        (7, line),
        (9, line),
        (1, None),
        (2, ""),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "removed_spans", "spans"
    )
    result_df = remove_repeated_units(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [(None, ""), (7, line), (7, line), (9, ""), *rows[4:]]
    actual = [(row.doc_id, row.text) for row in result_df.collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_invalid_units(spark):
    assert run_substring_dedup(spark, []) == []
    with pytest.raises(ValueError):
        Units(passage_words=10)


def test_report_flags_every_repeated_fifty_word_window(spark, medium_dir):
    rows = texts_without_repeated_passages(spark, medium_dir).collect()
    report = {row.doc_id: row for row in rows}
    first_seen = {25: {}, 50: {}}
    for doc in sorted(spark.read.parquet(f"{medium_dir}/documents.parquet").collect()):
        words = split_words(doc.text.lower())
        has_repeats = dict.fromkeys(first_seen, False)
        for window_size, first_end_by_hash in first_seen.items():
            for start in range(len(words) - window_size + 1):
                window_hash = hash(tuple(words[start : start + window_size]))
                end = (doc.doc_id, start + window_size)
                has_repeats[window_size] |= first_end_by_hash.setdefault(
                    window_hash, end
                ) <= (doc.doc_id, start)
        row = report[doc.doc_id]
        assert has_repeats[50] <= row.has_repeats <= has_repeats[25]
        assert row.removed_chars == len(doc.text) - len(row.text)
