"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

Each query traverses the forest once to list the leaves to probe. Rows are partitioned into shards
and queries into blocks, both of bounded size. Each task indexes one shard by leaf, then reranks
the candidates for one block of queries by exact cosine similarity. The number of leaves to probe
depends on the data, so it is calibrated against a brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from offblock.llm import arrays
from offblock.llm.projection_forest import Forest
from offblock.runtime import create_small_dataframe, materialize_as_table

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Forest size, recall target and task sizes for a nearest-neighbour search.

    Splits are fitted on ``sample_rows`` vectors, with ``leaf_size`` of them per leaf; every row
    is then indexed. The number of leaves to probe is calibrated to reach ``recall`` on a sample of
    ``trial_queries`` queries. A task holds about ``shard_rows`` rows and ``block_queries`` queries.
    """

    n_trees: int = 64
    leaf_size: int = 8
    sample_rows: int = 32_768
    recall: float = 0.97
    trial_queries: int = 256
    shard_rows: int = 16_384
    block_queries: int = 2_048
    seed: int = 0


class _Vectors:
    """Rows of ``vec_id`` and ``embedding`` stored as a float64 matrix."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        self.matrix = values.astype(np.float64).reshape(len(table), -1)
        self.norms = np.sqrt((self.matrix * self.matrix).sum(axis=1))
        self.units = self.matrix / self.norms[:, None]

    def rerank(
        self, queries: "_Vectors", candidates: Iterator[np.ndarray], k: int
    ) -> pa.Table:
        """Return each query's top ``k`` candidates by exact cosine, excluding self-matches."""
        results = []
        for query_index, rows in enumerate(candidates):
            rows = rows[self.ids[rows] != queries.ids[query_index]]
            # Unlike a matrix product, this rounds equal vectors identically at any row position.
            dot_products = (self.matrix[rows] * queries.matrix[query_index]).sum(axis=1)
            scores = dot_products / (self.norms[rows] * queries.norms[query_index])
            top_k = _top_k_with_ties(scores, k)
            top_k = top_k[np.lexsort((self.ids[rows[top_k]], -scores[top_k]))[:k]]
            query_ids = np.full(len(top_k), queries.ids[query_index])
            results.append((query_ids, self.ids[rows[top_k]], scores[top_k]))
        return pa.table(
            [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
        )


def _top_k_with_ties(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, including ties within rounding error."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    return np.flatnonzero(scores >= cutoff - 1e-12)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep one vector with a finite, positive norm per non-null id."""
    squared_norm = expr(
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))"
    )
    return (
        df.select(col("vec_id").cast("long"), "embedding")
        .filter(
            col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(df: DataFrame, n_rows: int) -> _Vectors:
    # Materialize first, because collecting a top-k directly fetches k rows from every partition.
    return _Vectors(
        materialize_as_table(df.orderBy(xxhash64("vec_id")).limit(n_rows)).toArrow()
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _estimate_leaves_for_recall(
    vectors: DataFrame, trial_queries: _Vectors, forest: Forest, k: int, recall: float
) -> int:
    """Return how many leaves the trial queries must probe to reach the target ``recall``."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _Vectors(pa.table(batch))
            candidates = (
                _top_k_with_ties(scores, k + 1)
                for scores in trial_queries.units @ shard.units.T
            )
            yield from shard.rerank(trial_queries, candidates, k).to_batches()

    def count_visits(neighbours: pa.Table) -> pa.Table:
        query = trial_queries.units[
            trial_queries.ids == neighbours["query_id"][0].as_py()
        ][0]
        remaining = [
            set(leaves)
            for leaves in forest.leaves_of(_Vectors(neighbours).units).tolist()
        ]
        visits = []
        traversal = enumerate(forest.leaves_near(query), start=1)
        while remaining:
            step, leaf = next(traversal)
            visits += [step for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
        return pa.table({"visits": visits})

    ground_truth = _top_k_matches(
        vectors.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
    )
    by_query = vectors.join(broadcast(ground_truth), "vec_id").groupBy("query_id")
    visits = sorted(
        row[0] for row in by_query.applyInArrow(count_visits, "visits long").collect()
    )
    return visits[math.ceil(recall * len(visits)) - 1] if visits else 0


def _with_leaves(queries: DataFrame, forest: Forest, n_leaves: int) -> DataFrame:
    def append_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traversals = map(forest.leaves_near, _Vectors(pa.table(batch)).units)
            leaves = [
                np.fromiter(islice(traversal, n_leaves), np.int32)
                for traversal in traversals
            ]
            yield batch.append_column("leaves", pa.array(leaves))

    schema = queries.withColumn("leaves", lit(None).cast("array<int>")).schema
    return queries.mapInArrow(append_leaves, schema)


def _salt_and_replicate(
    df: DataFrame, salt_col: str, n_salts: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row to one of ``n_salts`` salts and replicate it for each salt of the other side."""
    salt = pmod(xxhash64("vec_id"), lit(n_salts)).cast("int")
    replica = explode(sequence(lit(0), lit(n_replicas - 1)))
    return df.select("*", salt.alias(salt_col), replica.alias(replica_col))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the exact cosine similarity in double precision, with ties broken by the smaller id.
    A query never matches its own id, and gets fewer than ``k`` rows only if no more exist.

    Rows are skipped if the id is null, or if the vector is null, zero, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids are resolved by
    keeping the lexicographically smallest embedding.
    """
    corpus = materialize_as_table(_filter_valid_vectors(vectors))
    dimension_counts = corpus.groupBy(size("embedding").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    has_expected_dim = size("embedding") == (
        most_common["length"] if most_common else 0
    )
    queries = materialize_as_table(
        _filter_valid_vectors(queries).filter(has_expected_dim)
    )
    n_queries = queries.count()
    if not n_queries:
        return create_small_dataframe(corpus.sparkSession, [], _RESULT_SCHEMA)

    # Ties go to the smaller id, so only the first k + 1 copies of a vector can appear in a result.
    copy_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    corpus = materialize_as_table(
        corpus.filter(has_expected_dim)
        .withColumn("copy", copy_rank)
        .filter(f"copy <= {k + 1}")
        .drop("copy")
    )
    sample = _sample_vectors(corpus, config.sample_rows).units
    forest = Forest.grow(sample, config.n_trees, config.leaf_size, config.seed)
    n_leaves = _estimate_leaves_for_recall(
        corpus, _sample_vectors(queries, config.trial_queries), forest, k, config.recall
    )
    # No leaf is empty, so probing k + 1 leaves of one tree yields k rows besides the query itself.
    queries = _with_leaves(queries, forest, max(n_leaves, config.n_trees * k + 1))

    def search_shard(shard_rows: pa.Table, block_queries: pa.Table) -> pa.Table:
        if not len(shard_rows) or not len(block_queries):
            return pa.table({})
        shard = _Vectors(shard_rows)
        leaves = forest.leaves_of(shard.units).ravel()
        rows_by_leaf = np.argsort(leaves) // config.n_trees
        sizes = np.bincount(leaves, minlength=forest.splits.size)
        starts = arrays.sizes_to_offsets(sizes)
        probed_leaves = (
            leaf_list.values.to_numpy() for leaf_list in block_queries["leaves"]
        )
        hits = (
            rows_by_leaf[arrays.expand_ranges(starts[leaf_ids], sizes[leaf_ids])]
            for leaf_ids in probed_leaves
        )
        candidates = (np.flatnonzero(np.bincount(row_indices)) for row_indices in hits)
        return shard.rerank(_Vectors(block_queries), candidates, k)

    n_shards = math.ceil(corpus.count() / config.shard_rows)
    n_blocks = math.ceil(n_queries / config.block_queries)
    shards = _salt_and_replicate(corpus, "shard", n_shards, "block", n_blocks).groupBy(
        "shard", "block"
    )
    blocks = _salt_and_replicate(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "shard", "block"
    )
    matches = shards.cogroup(blocks).applyInArrow(search_shard, _MATCH_SCHEMA)
    return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")
