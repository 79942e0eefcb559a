"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and a data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Null and empty texts
are never flagged as toxic or contaminated, and deduplication keeps one of them. An empty input
produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from offblock.llm.decontamination import find_contamination
from offblock.llm.line_dedup import remove_repeated_lines
from offblock.llm.near_dedup import drop_near_duplicates
from offblock.llm.packing import pack_documents
from offblock.llm.queries import TOXICITY_THRESHOLD, read_corpus_table
from offblock.llm.tokenization import TextEncoder
from offblock.llm.toxicity import fit_toxicity_model, score_toxicity
from offblock.runtime import materialize_as_table


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _unpack_metadata(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select(
        *[c if c == "text" else col("row")[c].alias(c) for c in original_df.columns]
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        _pack_metadata(docs), fit_toxicity_model(training_docs, labels)
    )
    return _unpack_metadata(
        scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result."""
    deduped_df = remove_repeated_lines(_pack_metadata(docs))
    filtered_df = _unpack_metadata(
        deduped_df.filter(r"size(removed_runs) = 0 OR text RLIKE '\\S'"), docs
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    checked_df = find_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(checked_df.filter("n_hit = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return pack_documents(docs, TextEncoder.named(), keep_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
