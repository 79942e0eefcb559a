"""Test incrementally maintained token totals against a full recomputation."""

import random
from collections import Counter

from offblock.llm.token_counts import TokenRollup, count_tokens
from offblock.llm.tokenization import TextEncoder
from tests.helpers import stopping_before_publish
from tests.llm.corpora import (
    make_documents,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_packing import TOKENIZER_FILES, plain_ids

KEYS_SCHEMA = "doc_id long, tokenizer string"
COUNTS_SCHEMA = f"{KEYS_SCHEMA}, source string, lang string, n_tokens long"


def totals(rollup):
    return {row[:3]: row[3:] for row in rollup.totals().collect()}


def compute_expected_counts(rows):
    n_docs, n_tokens = Counter(), Counter()
    for _, tokenizer, source, lang, count in rows:
        n_docs[source, lang, tokenizer] += 1
        n_tokens[source, lang, tokenizer] += count or 0
    return {group: (n_docs[group], n_tokens[group]) for group in n_docs}


def test_totals_match_full_recomputation_after_upserts_and_deletes(spark, tmp_path):
    rng, rollup, current_rows = random.Random(7), TokenRollup(spark, str(tmp_path)), []
    column_values = (
        [None, *range(12)],
        ["v1", "v2", None],
        ["web", None],
        ["de", None],
        [None, 0, 5, 70],
    )
    for batch in range(4):
        upserts = [tuple(map(rng.choice, column_values)) for _ in range(20)]
        upserts.append(upserts[0])
        deleted_keys = [tuple(map(rng.choice, column_values[:2])) for _ in range(10)]
        changed_keys = {row[:2] for row in upserts + deleted_keys}
        current_rows = [
            row for row in current_rows if row[:2] not in changed_keys
        ] + upserts
        upserts_df = add_conflicting_columns(
            table(spark, COUNTS_SCHEMA, upserts), "n_docs", "key", "part"
        )
        assert rollup.commit(
            f"batch {batch}",
            upserts_df,
            add_conflicting_columns(table(spark, KEYS_SCHEMA, deleted_keys)),
        )
        assert totals(rollup) == compute_expected_counts(current_rows)
    rollup.commit("clear", deleted=table(spark, COUNTS_SCHEMA, current_rows))
    assert totals(rollup) == {}


def test_commit_is_idempotent_across_interruptions_and_replays(spark, tmp_path):
    first_df, second_df = (
        table(spark, COUNTS_SCHEMA, [(1, "v1", "web", "en", n)]) for n in (10, 25)
    )
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("first", first_df)
    with stopping_before_publish():
        rollup.commit("second", second_df)
    assert totals(rollup) == {("web", "en", "v1"): (1, 10)}

    restarted_rollup = TokenRollup(spark, str(tmp_path))
    assert restarted_rollup.commit("second", second_df)
    assert not restarted_rollup.commit(
        "first", first_df
    ) and not restarted_rollup.commit("second", second_df)
    assert totals(restarted_rollup) == {("web", "en", "v1"): (1, 25)}


def test_edge_case_token_counts_match_each_reference_tokenizer(spark):
    texts = [None, "", "Two words", generate_random_text("long", 50_000)]
    encoders = [TextEncoder.named(name) for name in TOKENIZER_FILES]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts), "tokenizer", "n_tokens", "counts"
    )
    counts_df = count_tokens(docs_df, encoders).select(
        "doc_id", "tokenizer", "n_tokens"
    )
    assert sorted(counts_df.collect()) == [
        (doc_id, encoder.version, len(plain_ids(text, name)))
        for doc_id, text in enumerate(texts)
        for encoder, name in zip(encoders, TOKENIZER_FILES)
    ]


def test_handles_empty_batches(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert totals(rollup) == {}
    assert rollup.commit(
        "no rows", count_tokens(make_documents(spark, []), [TextEncoder.named()])
    )
    assert rollup.commit("no tables")
    assert totals(rollup) == {}
