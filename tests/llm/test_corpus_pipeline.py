"""Test the pipeline on a corpus with one targeted case per stage. The toxic word is fictional."""

from unittest.mock import patch

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_random_text,
    table,
    add_conflicting_columns,
)


def write_corpus_tables(spark, data_dir, docs_df, labels=(), benchmark_items=()):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    leaked_text = generate_random_text("leak", 15)
    footer = "a footer that many pages share"
    texts = {n: f"{generate_random_text(n, 150)}\n{footer}" for n in range(40)}
    texts |= {
        n: f"zorkwit {generate_random_text(n, 70)} zorkwit {generate_random_text(-n, 70)} zorkwit"
        for n in range(40, 50)
    }
    texts |= {
        50: texts[1],
        51: f"Re: {texts[2]}",
        52: f"{generate_random_text(52, 99)} {leaked_text} {generate_random_text(-52, 9)}",
    }
    texts |= {
        53: None,
        54: "",
        55: generate_random_text("long", 50_000),
        None: generate_random_text("no id", 30),
    }
    rows = [
        (n, text, None, "web", text and len(text) or None) for n, text in texts.items()
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]]), "toxicity", "n_hit"
    )
    labels = [(n, int(n >= 40)) for n in range(48)]
    data_dir = write_corpus_tables(spark, tmp_path, docs_df, labels, [(1, leaked_text)])

    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda _, df, path: stage(
            spark, stage_inputs.setdefault(name, df), path
        )

    with patch.object(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    ):
        pieces = corpus_pipeline.run(spark, data_dir).collect()

    assert all(df.dtypes == docs_df.dtypes for df in stage_inputs.values())
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in stage_inputs.values()
    ]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        set(range(40, 50)),
        {50},
        {51, 54},
        {52},
    ]
    retained_rows = stage_inputs["packing"].collect()
    assert [row.doc_id for row in retained_rows if footer in (row.text or "")] == [0]
    assert all(
        row.n_chars == len(row.text) and row.n_hit == "extra"
        for row in retained_rows
        if row.text
    )
    assert sorted(str(row.doc_id) for row in pieces if row.piece == 0) == sorted(
        map(str, ids[-1])
    )


def test_empty_inputs_return_no_rows(spark, tmp_path):
    data_dir = write_corpus_tables(spark, tmp_path, table(spark, DOCUMENTS_SCHEMA, []))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
