"""Test the distributed suffix array and line-run deduplication against brute-force references."""

import os
import random
from unittest.mock import patch

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from offblock.llm.line_dedup import remove_repeated_lines
from offblock.llm.queries import texts_without_repeated_lines
from offblock.llm.suffix_array import suffix_array
from offblock.operators.keyed import attach
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    plan_of,
    generate_random_text,
    table,
    add_conflicting_columns,
)


def assert_suffix_array_matches_naive_sort(spark, sequences):
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(sequences) for i in range(len(s))
    )
    expected = [
        (sequence, offset, position, len(os.path.commonprefix([suffix, previous[0]])))
        for position, (previous, (suffix, sequence, offset)) in enumerate(
            zip([([],), *suffixes], suffixes)
        )
    ]
    sequences_df = table(
        spark, "sequence long, symbols array<int>", enumerate(sequences)
    )
    assert suffix_array(sequences_df).orderBy("position").collect() == expected


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(3)
    sequences = [
        rng.choices([1, 2, 3], [6, 3, 1], k=rng.randint(0, 25)) for _ in range(30)
    ]
    sequences += [[1] * 70, sequences[0], sequences[1][3:], [1, 2] * 19, [2, 1] * 30]
    assert_suffix_array_matches_naive_sort(spark, sequences)


def test_prefix_doubling_continues_only_for_sequences_with_tied_ranks(spark):
    shared_prefix = list(range(100, 140))
    power_of_two_prefixes = [shared_prefix[:8], shared_prefix[:16], shared_prefix[:32]]
    untied_sequences = [[n, n + 1, 7] for n in range(500)] + [
        list(range(1000, 1300)),
        [*shared_prefix[-3:], 1],
    ]
    sequences = [
        [*shared_prefix, 1],
        [*shared_prefix, 2],
        *power_of_two_prefixes,
        *untied_sequences,
    ]
    with patch("offblock.llm.suffix_array.attach", side_effect=attach) as attach_spy:
        assert_suffix_array_matches_naive_sort(spark, sequences)
    n_ranked = [call.args[0].count() for call in attach_spy.call_args_list]
    assert n_ranked == [
        sum(map(len, sequences)),
        82 + 32 + 16 + 8,
        82 + 32 + 16,
        82 + 32,
    ]


def brute_force_line_dedup(texts, min_lines, min_chars):
    """Remove repeated line runs by matching from each line against a trie of all earlier runs."""
    trie, result = {}, []
    for text in texts:
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if line.strip(" \t\r")]
        nonblank_lines, removed_indices = [
            lines[n].strip(" \t\r") for n in line_numbers
        ], set()
        for start in range(len(nonblank_lines)):
            node, run = trie, []
            for line in nonblank_lines[start:]:
                run += [line] * (line in node)
                node = node.setdefault(line, {})
            if len(run) >= min_lines and len("".join(run)) >= min_chars:
                removed_indices.update(
                    range(
                        line_numbers[start],
                        [*line_numbers, len(lines)][start + len(run)],
                    )
                )
        result.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
    return result


@pytest.mark.parametrize("min_lines, min_chars", [(1, 12), (3, 0)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(4)
    lines = [
        "}",
        "é😀",
        " é😀\r",
        "four",
        "",
        " ",
        "of eight",
        "a line of over twelve",
        "x",
        "y",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(50)]
    texts += [texts[5], texts[5], f"new\n{texts[6]}\nnewer", "z\n" * 40]
    deduplicated_df = remove_repeated_lines(
        make_documents(spark, texts), min_lines, min_chars
    )
    actual = [row.text for row in deduplicated_df.orderBy("doc_id").collect()]
    assert actual == brute_force_line_dedup(texts, min_lines, min_chars)


def test_handles_edge_case_rows_and_duplicate_run_at_end_of_long_text(spark):
    run = "a line that is long enough\n\n}"
    long_text = (
        generate_random_text("long", 100_000)
        .replace(" ", " word ")
        .replace("a word ", "a\nword ")
    )
    long_text = "\n".join(
        f"{line_number} {line}"
        for line_number, line in enumerate(long_text.split("\n"))
    )
    rows = [
        (None, run),
        (3, run),
        (3, run),
        (8, f"{long_text}\n{run}"),
        (1, None),
        (2, ""),
        (9, "}"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "removed_runs", "runs", "number"
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert result_df.orderBy("doc_id").select("text", "removed_runs").collect() == [
        ("", [(0, 3)]),
        (None, []),
        ("", []),
        (run, []),
        (run, []),
        (long_text, [(long_text.count("\n") + 1, 3)]),
        ("}", []),
    ]


def test_removes_large_duplicate_block_as_single_run(spark):
    long_text = "\n".join(map(str, range(60_000)))
    rows = remove_repeated_lines(
        make_documents(spark, [long_text, f"Preface\n{long_text}"])
    ).collect()
    assert sorted((row.doc_id, row.text, row.removed_runs) for row in rows) == [
        (0, long_text, []),
        (1, "Preface", [(1, 60_000)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_without_python_udfs(spark, small_dir):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        report_df = texts_without_repeated_lines(spark, small_dir)
    plans = "".join(
        map(
            plan_of,
            [report_df, *[call.args[0]._df for call in write_spy.call_args_list]],
        )
    )
    assert not any(
        name in plans for name in ("Python", "Pandas", "Arrow", "RDD", "Cartesian")
    )

    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    actual = [row.text for row in sorted(report_df.collect())]
    assert actual == brute_force_line_dedup([doc.text for doc in docs], 1, 20)
