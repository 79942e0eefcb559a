"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Candidate pairs are never materialized. Exact duplicates are collapsed first. The texts in an LSH
bucket form a *group*, keyed by its earliest text, and groups are verified inside tasks in blocks
of bounded size:

1. Compare each text with the earliest text it shares a bucket with. This resolves groups of
   near duplicates of any size in linear time.
2. In groups with many clusters, such as texts that only quote the same passage, use shingle
   counts to prune texts that have too little overlap to match.
3. In groups that still span several clusters, compare blocks from different clusters pairwise,
   so that no match within a bucket is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from offblock.llm import arrays, frames, probminhash
from offblock.llm.components import connected_components, map_to_roots
from offblock.operators.keyed import attach
from offblock.runtime import materialize_as_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their count-weighted shingles of
    ``shingle_words`` words is at least ``threshold``. With the default bands, three in a million
    pairs at the threshold share no bucket. A block holds about ``block_bytes`` of text and at
    most about ``block_texts`` texts; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    block_bytes: int = 2_000_000
    block_texts: int = 200

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's LSH bucket hashes, one per band, or an empty list if it has no words."""
        chunks = []
        for bags in probminhash.shingle_bags(texts, self.shingle_words):
            non_empty = np.flatnonzero(bags.sizes)
            signatures = probminhash.compute_signatures(
                bags, self.n_bands * self.band_size
            )[non_empty]
            hashes = np.arange(self.n_bands, dtype=np.uint64) * arrays.HASH_INCREMENT
            for registers in np.hsplit(signatures, self.band_size):
                hashes = arrays.hash_uint64(hashes + registers)
            values = pa.array(hashes.view(np.int64).ravel())
            text_indices = non_empty.repeat(self.n_bands)
            chunks.append(arrays.to_list_array(values, text_indices, len(bags.sizes)))
        return pa.concat_arrays(chunks)

    def shares(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's ``shingle`` hashes with their normalized weights as ``share``."""
        return pa.concat_arrays(
            arrays.to_list_array(
                arrays.to_struct_array(
                    shingle=bags.shingles.view(np.int64), share=bags.shares()
                ),
                arrays.parent_indices(bags.sizes),
                len(bags.sizes),
            )
            for bags in probminhash.shingle_bags(texts, self.shingle_words)
        )

    def links(self, batch: pa.Table) -> pa.Table:
        """Return minimal edges connecting the similar clusters in rows of ``label`` and ``text``."""
        keys = batch["label"].combine_chunks()
        fields = np.column_stack([field.to_numpy() for field in keys.flatten()])
        _, first_indices, labels = np.unique(
            fields, axis=0, return_index=True, return_inverse=True
        )
        shards = probminhash.shingle_bags(
            batch["text"].combine_chunks(), self.shingle_words
        )
        bags = probminhash.ShingleBags(*map(np.concatenate, zip(*shards)))
        roots = first_indices[
            probminhash.merge_similar(bags, labels, self.threshold)[first_indices]
        ]
        edges = pa.table({"node": keys.take(first_indices), "other": keys.take(roots)})
        return edges.filter(pc.not_equal(first_indices, roots))

    def load(self) -> Column:
        """Return a text's size in bytes for block sizing, with a minimum that caps texts per block."""
        return greatest(octet_length("text"), lit(self.block_bytes // self.block_texts))

    def n_blocks(self, total_load: Column) -> Column:
        """Return the number of blocks needed to hold ``total_load`` bytes."""
        return ceil(total_load / self.block_bytes).alias("n_blocks")


def _block_id() -> Column:
    return pmod(xxhash64("doc"), col("n_blocks"))


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    df = materialize_as_table(df)
    return df.join(
        frames.prefilter_by_keys(texts, df, "doc").dropDuplicates(["doc"]), "doc"
    )


def _verified(
    seats: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each ``meeting`` batch and return the labels' connected components."""
    key_type = texts.schema["doc"].dataType.simpleString()
    batches = (
        _join_texts(seats, texts).select("meeting", "label", "text").groupBy("meeting")
    )

    def verify_batch(batch: pa.Table) -> pa.Table:
        return likeness.links(batch)

    return connected_components(
        batches.applyInArrow(verify_batch, f"node {key_type}, other {key_type}")
    )


def _assign_blocks_by_earliest(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each text to a block of its earliest group, replicating the leader to every block."""
    followers = (
        members.filter("doc != group")
        .groupBy("doc")
        .agg(F.min("group").alias("group"), F.max("load").alias("load"))
    )
    block_counts = followers.groupBy("group").agg(likeness.n_blocks(F.sum("load")))
    follower_blocks = attach(followers, block_counts, ["group"]).select(
        "group", "doc", _block_id().alias("block")
    )
    leader_blocks = block_counts.selectExpr(
        "group", "group AS doc", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    assignments = follower_blocks.unionByName(leader_blocks)
    return assignments.selectExpr(
        "xxhash64(group, block) AS meeting", "doc", "doc AS label"
    )


def _prune_large_groups(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members of large groups that cannot match a text in another cluster.

    If two texts have fractions p and q of their weight on shingles that also occur in another
    cluster, their similarity is at most pq / (p + q - pq). One aggregation by shingle gives p for
    every text. A text is dropped if the bound is below the threshold even for q = 1. It is flagged
    ``is_aloof`` if the bound is below the threshold for q = p, so no two flagged texts from
    different clusters can match.
    """
    large_groups = members.groupBy("group").agg(
        count_distinct("label").alias("n_classes")
    )
    large_groups = large_groups.filter(col("n_classes") > likeness.block_texts)
    members = materialize_as_table(attach(members, large_groups, ["group"]))
    large_group_members = members.filter("n_classes IS NOT NULL")

    shares_udf = arrays.sharded_udf(
        likeness.shares, "array<struct<shingle: long, share: double>>"
    )
    bags = _join_texts(large_group_members.select("doc", "label").distinct(), texts)
    bags = bags.select(
        "doc", xxhash64("label").alias("class"), shares_udf("text").alias("bag")
    )
    shingles = materialize_as_table(bags.select("doc", "class", inline("bag")))
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(class) < max(class) AS is_shared")
    )
    shared = attach(
        shingles.drop("class"), shingle_flags.filter("is_shared"), ["shingle"]
    ).filter("is_shared")
    min_similarity = f"{likeness.threshold} - 1e-6"
    return (
        attach(members, shared.groupBy("doc").agg(F.sum("share").alias("p")), ["doc"])
        .withColumn("p", expr("if(n_classes IS NULL, 1, p)"))
        .filter(f"p >= {min_similarity}")
        .selectExpr(
            "group",
            "doc",
            "load",
            "label",
            f"p / (2 - p) < {min_similarity} AS is_aloof",
        )
    )


def _assign_cross_class_blocks(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign texts to block pairs that cover the cross-cluster comparisons in each group.

    Each group is partitioned by ``side``. A cluster larger than a block gets its own side, and all
    clusters containing only ``is_aloof`` texts share one; blocks within such a side are never
    paired. The remaining clusters are pooled in the null side, whose blocks are also paired with
    each other.
    """
    clusters = members.groupBy("group", "label").agg(
        F.sum("load").alias("load"), bool_and("is_aloof").alias("all_aloof")
    )
    side = expr(
        f"if(all_aloof, 0, if(load > {likeness.block_bytes}, xxhash64(label), NULL))"
    )
    clusters = materialize_as_table(clusters.withColumn("side", side))
    sides = (
        clusters.groupBy("group", "side")
        .agg(likeness.n_blocks(F.sum("load")), count("*").alias("n"))
        .groupBy("group")
        .agg(
            collect_list(struct("side", "n_blocks")).alias("sides"),
            F.sum("n").alias("n"),
        )
        .filter("n > 1")
    )
    block_hashes = "xxhash64(side, block), xxhash64(facing.side, facing_block)"
    return (
        attach(
            members, attach(clusters.drop("load"), sides, ["group"]), ["group", "label"]
        )
        .filter("sides IS NOT NULL")
        .withColumn(
            "n_blocks", expr("filter(sides, own -> own.side <=> side)[0].n_blocks")
        )
        .withColumn("block", _block_id())
        .withColumn("facing", explode("sides"))
        .filter("(side = facing.side) IS NOT TRUE")
        .withColumn("facing_block", expr("explode(sequence(0, facing.n_blocks - 1))"))
        .withColumn(
            "meeting",
            expr(f"xxhash64(group, least({block_hashes}), greatest({block_hashes}))"),
        )
        .select("meeting", "doc", "label")
    )


def _compute_class_labels(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``doc`` key and ``label``, the earliest key in its cluster."""
    text = coalesce(frames.valid_text(), lit("")).alias("text")
    keyed = docs.select("doc_id", frames.doc_key().alias("doc"), text)
    buckets = arrays.sharded_udf(likeness.buckets, "array<long>")("text").alias(
        "buckets"
    )
    content_hash = frames.hash128("text").alias("content")
    hashed = materialize_as_table(
        keyed.select(
            "doc_id", "doc", content_hash, likeness.load().alias("load"), buckets
        )
    )

    first_values = [first(name).alias(name) for name in ("load", "buckets")]
    unique_docs = materialize_as_table(
        hashed.groupBy("content").agg(F.min("doc").alias("doc"), *first_values)
    )
    bucketed = unique_docs.select("doc", "load", explode("buckets").alias("bucket"))
    collisions = frames.with_first_occurrence(
        materialize_as_table(frames.filter_duplicate_keys(bucketed, ["bucket"])),
        ["bucket"],
        "doc",
    )
    members = materialize_as_table(
        collisions.selectExpr("earliest AS group", "doc", "load").distinct()
    )
    texts = materialize_as_table(
        frames.prefilter_by_keys(keyed.drop("doc_id"), members, "doc")
    )

    first_pass = _verified(
        _assign_blocks_by_earliest(members, likeness), texts, likeness
    )
    members = map_to_roots(members.withColumn("label", col("doc")), first_pass, "label")
    members = materialize_as_table(_prune_large_groups(members, texts, likeness))
    second_pass = _verified(
        _assign_cross_class_blocks(members, likeness), texts, likeness
    )

    labels = unique_docs.selectExpr("content", "doc AS label")
    labels = map_to_roots(
        map_to_roots(labels, first_pass, "label"), second_pass, "label"
    )
    return attach(hashed, labels, ["content"]).select("doc_id", "doc", "label")


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's earliest id) and ``is_duplicate``.

    A cluster is a connected component of matching documents, and all but its earliest document
    are duplicates. Texts are never truncated. A null text is treated as empty, and texts without
    words match only identical texts. Repeated rows count as one document. A cluster with only
    null ids gets the maximum long value as its id. Other columns are ignored.
    """
    return _compute_class_labels(docs, likeness).selectExpr(
        "doc_id", "label.id AS class_id", "doc != label AS is_duplicate"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the earliest document of each cluster with all its columns, deduplicating repeated rows."""
    duplicates = (
        _compute_class_labels(docs, likeness).filter("doc != label").select("doc")
    )
    keyed = docs.select(frames.doc_key().alias("doc"), struct("*").alias("row"))
    return (
        keyed.join(duplicates, "doc", "left_anti")
        .dropDuplicates(["doc"])
        .select("row.*")
    )
