"""Test tokenization against `tokenizers`, and packing against sequential best-fit-decreasing."""

import bisect
import os
import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offblock.llm.packing import assemble_sequences, best_fit, pack_documents
from offblock.llm.queries import packing_plan
from offblock.llm.tokenization import TextEncoder
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_random_text,
    table,
    add_conflicting_columns,
)

TOKENIZER_FILES = "byte_bpe_50k.json", "word_bpe_49k.json"
ENCODERS = {name: TextEncoder.named(name) for name in TOKENIZER_FILES}
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    for name in TOKENIZER_FILES
}
PIECES_SCHEMA = "piece_id long, length long"
EDGE_CASE_FRAGMENTS = [
    *"    \n\n\t\r\0\x1f\x85\xa0 　'sa1.é€中😀",
    "<|endoftext|>",
    "the",
    "'ll",
]
TEXT_STRATEGY = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


def plain_ids(text, name=TOKENIZER_FILES[0]):
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoded = ENCODERS[name].encode(pa.array(["ignored", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [plain_ids(text, name) for text in texts]


def test_low_code_points_and_very_long_runs_match_reference_tokenizer():
    texts = [
        f"a{char}b {char}{char} 1{char}'s\n{char}  {char}."
        for char in map(chr, range(0x600))
    ]
    texts += ["a" * 200_000, " " * 1_200_000 + "x", "\n" * 19_000 + "x"]
    assert ENCODERS[TOKENIZER_FILES[0]].encode(pa.array(texts)).to_pylist() == list(
        map(plain_ids, texts)
    )


def count_sequential_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "lengths",
    [
        [min(1 + int(random.Random(n).expovariate(1 / 60)), 256) for n in range(3000)],
        [90] * 1001,
        [1] * 3000 + [200] * 5,
        [256, 129, 128, 128, 127],
    ],
    ids=["mixed", "equal", "tiny", "edges"],
)
def test_bin_count_is_within_tolerance_of_sequential_best_fit(spark, lengths):
    pieces_df = table(spark, PIECES_SCHEMA, enumerate(lengths))
    rows = pieces_df.join(best_fit(pieces_df, 256), "piece_id").collect()
    assert sorted(row.piece_id for row in rows) == list(range(len(lengths)))
    assert validate_and_count_sequences(
        rows, 256
    ) <= 1.005 * count_sequential_best_fit_bins(lengths, 256)


def test_best_fit_picks_tightest_bin_and_prefers_longer_piece_on_conflict(spark):
    pieces_df = table(spark, PIECES_SCHEMA, enumerate([60, 70, 80, 25, 28, 19]))
    placements = sorted(best_fit(pieces_df, 100).collect())
    assert placements[3:] == [(3, 0, 60), (4, 1, 70), (5, 2, 80)]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length"):
        best_fit(table(spark, PIECES_SCHEMA, [(1, 5), (2, length)]), 100)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_random_text("long", 30_000)),
    ]
    rows += [(None, "no id"), (6, "twice"), (6, "twice")]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "piece", "length", "ids", "pieces"
    )
    packed_df = pack_documents(docs_df, TextEncoder.named(), capacity=64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect(), key=lambda row: row.piece)
    restored = defaultdict(list)
    for row in pieces:
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        row[0]: [*plain_ids(row[1]), 0] * rows.count(row) for row in rows
    }
    assert [(row.start, row.length) for row in pieces if row.doc_id == 3] == [(0, 64)]
    assert [(row.start, row.length) for row in pieces if row.doc_id == 4] == [
        (0, 1),
        (1, 64),
    ]
    assert validate_and_count_sequences(pieces, 64) == len(sequences)


def test_empty_input_returns_no_rows(spark):
    packed_df = pack_documents(make_documents(spark, []), TextEncoder.named())
    assert assemble_sequences(packed_df).collect() == []


def test_packing_plan_covers_every_token_exactly_once(spark, medium_dir):
    expected = []
    for doc in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        token_ids = [*plain_ids(doc.text), 0]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            piece_tokens = token_ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    checksum,
                )
            )
    rows = packing_plan(spark, medium_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    reference_bin_count = count_sequential_best_fit_bins(
        [row.length for row in rows], 2048
    )
    assert validate_and_count_sequences(rows, 2048) <= 1.005 * reference_bin_count
