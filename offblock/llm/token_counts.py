"""Incrementally maintained token totals by source, language and tokenizer version.

An append-only journal records each batch's additions and retractions per document and
tokenizer. Each batch is converted to these signed deltas, which are aggregated into the totals,
so stored documents are never recounted.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from offblock.llm import arrays, tokenization
from offblock.llm.frames import valid_text
from offblock.llm.tokenization import TextEncoder
from offblock.operators.keyed import sum_by
from offblock.runtime import create_small_dataframe, materialize_as_table
from offblock.sources.outputs import OutputFolder, collect_partitions

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_SCHEMAS = {"totals": _TOTALS_SCHEMA, "journal": f"doc_id long, {_TOTALS_SCHEMA}"}

# Bucketing the journal lets a small batch read only the partitions that contain its documents.
_JOURNAL_BUCKETS = 16


def _token_count(encoder: TextEncoder) -> Column:
    def count_batch(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(encoder.encode(texts))

    return arrays.sharded_udf(count_batch, "long", tokenization.SHARD_BYTES)(
        valid_text()
    )


def count_tokens(docs: DataFrame, encoders: Sequence[TextEncoder]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` per row and encoder.

    Long texts are not truncated. Null and empty texts have zero tokens.
    """
    versions = lit([encoder.version for encoder in encoders])
    counts = map_from_arrays(versions, array(*map(_token_count, encoders)))
    docs_with_counts = docs.select("doc_id", "source", "lang", counts.alias("counts"))
    return docs_with_counts.select(
        "*", explode("counts").alias("tokenizer", "n_tokens")
    ).drop("counts")


def _net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = sum_by(entries.select(*keys, "n_docs", "n_tokens"), keys)
    return totals.filter("n_docs != 0 OR n_tokens != 0")


class TokenRollup:
    """Token totals stored in a folder and updated by atomic, idempotent batch commits.

    Null is a valid key value in ``doc_id``, ``source``, ``lang`` and ``tokenizer``.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per source, language and tokenizer with documents."""
        return self._read(OutputFolder(self._spark, self._folder), "totals")

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless ``batch_id`` is already committed; return whether it was applied.

        ``counts`` has the schema returned by :func:`count_tokens`. Its rows are upserted by
        ``doc_id`` and ``tokenizer``, so an update may change the count, source or language.
        Duplicate rows within a batch are all counted, and a null count is treated as 0.
        ``deleted`` lists the (``doc_id``, ``tokenizer``) keys to delete before the upsert.
        Unknown keys in ``deleted`` and extra columns in either input are ignored.
        """
        output = OutputFolder(self._spark, self._folder)
        if output.has_taken_in(batch_id):
            return False
        additions = create_small_dataframe(self._spark, [], _SCHEMAS["journal"])
        if counts is not None:
            count_exprs = "1L AS n_docs", "coalesce(n_tokens, 0) AS n_tokens"
            additions = materialize_as_table(
                additions.unionByName(
                    counts.selectExpr("doc_id", *_GROUP_COLUMNS, *count_exprs)
                )
            )
        changed_keys = additions.select("doc_id", "tokenizer")
        if deleted is not None:
            changed_keys = changed_keys.unionByName(
                deleted.select(*changed_keys.columns)
            )

        bucket = pmod(xxhash64("doc_id"), lit(_JOURNAL_BUCKETS)).cast("string")
        join_key = struct("doc_id", "tokenizer")
        retractions = (
            self._read(output, "journal", collect_partitions(changed_keys, bucket))
            .withColumn("key", join_key)
            .join(
                changed_keys.select(join_key.alias("key")).distinct(),
                "key",
                "left_semi",
            )
            .selectExpr(
                "doc_id", *_GROUP_COLUMNS, "-n_docs AS n_docs", "-n_tokens AS n_tokens"
            )
        )
        deltas = materialize_as_table(
            _net_totals(additions.unionByName(retractions), ["doc_id", *_GROUP_COLUMNS])
        )
        output.append("journal", deltas, bucket)
        totals = self._read(output, "totals").unionByName(deltas.drop("doc_id"))
        output.write("totals", _net_totals(totals, _GROUP_COLUMNS))
        output.publish(batch_id)
        return True

    def _read(
        self, output: OutputFolder, name: str, partitions: set[str] | None = None
    ) -> DataFrame:
        if name in output:
            return output.read(name, partitions)
        return create_small_dataframe(self._spark, [], _SCHEMAS[name])
