"""Report queries that each apply one corpus operator to the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic), ``conversations`` (conv_id, turn, role, text) and ``embeddings``
(vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length

from offblock.llm import chat
from offblock.llm.decontamination import find_contamination
from offblock.llm.language_id import fit_language_model, identify_language
from offblock.llm.line_dedup import remove_repeated_lines
from offblock.llm.near_dedup import near_duplicate_classes
from offblock.llm.neighbours import nearest_neighbours
from offblock.llm.packing import pack_documents
from offblock.llm.substring_dedup import remove_repeated_units
from offblock.llm.tokenization import TextEncoder
from offblock.llm.toxicity import fit_toxicity_model, score_toxicity
from offblock.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7

# Reference implementation of the contamination report in DuckDB SQL; not designed to scale.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text, false FROM benchmark)
), phrases AS (
    SELECT item_id, size, words[place : place + size - 1] AS phrase
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS place
          FROM texts WHERE NOT is_document AND len(words) > 0)
), windows AS (
    SELECT doc_id, place, words[place : place + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
          FROM texts, (SELECT DISTINCT size FROM phrases) WHERE is_document)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE is_document
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; a null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams, and the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, keeping first occurrences, and report removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_units(docs).selectExpr(
        "doc_id",
        "size(removed_spans) > 0 AS has_repeats",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS removed_chars",
        "removed_spans",
        "text",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        (col("language") != col("best_lang")).alias("rejected"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 2,048-token training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, TextEncoder.named(), keep_ids=False)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and report the removed runs."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).selectExpr(
        "doc_id",
        "aggregate(removed_runs, 0L, (n, run) -> n + run.n_lines) AS removed_lines",
        "removed_runs",
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it duplicates an earlier member."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed from the output."""
    formatted = col("formatted")
    parsed = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        array_join(chat.extract_masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    plain_text_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({plain_text_expr}, 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _is_in_fold(1, 3)
    model = fit_toxicity_model(docs, labels.filter(~is_held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
