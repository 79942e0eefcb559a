"""Synthetic corpora and shared helpers for the LLM tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows; missing trailing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need escaping."""
    default_names = "doc", "row", "place", "label", "earliest", "size", "odd.`name`"
    return rows.select(
        "*", *[lit("extra").alias(name) for name in (*default_names, *names)]
    )


def generate_random_text(
    seed: object, n_words: int, letters: str = "abcdefghilmnoprstu"
) -> str:
    """Generate seeded random words; texts from different seeds share no passage."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII only (reference implementation)."""
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def remove_spans(text: str | None, spans: Iterable[Sequence[int]]) -> str | None:
    """Return the text with the given character spans removed."""
    removed_indices = {index for start, end, *_ in spans for index in range(start, end)}
    return text and "".join(
        char for index, char in enumerate(text) if index not in removed_indices
    )


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
