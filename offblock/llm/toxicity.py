"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels, taken from annotated spans where available. Documents
with only a document-level label are weakly labelled using *cues*: words, prefixes or suffixes
that are significantly more frequent in toxic documents than in clean ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from offblock.llm import arrays, crf
from offblock.llm.frames import valid_text, with_struct_fields
from offblock.llm.words import Words
from offblock.operators.keyed import union_all
from offblock.runtime import materialize_as_table

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_CUE_RATIO = 10
# Cap per-document counts, since further repeats in one document add no evidence for a cue.
_MAX_COUNT_PER_DOCUMENT = 4
# Added to each text's word count so that a single word cannot dominate a very short text's score.
_SMOOTHING_WORDS = 50

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Return the log-likelihood ratio against equal class rates, or 0 below ``_CUE_RATIO``."""
    total = np.maximum(toxic_counts + clean_counts, 1)
    llr = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (total * toxic_fraction))
    llr += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total * (1 - toxic_fraction))
    )
    return llr * (
        toxic_counts / toxic_fraction
        >= _CUE_RATIO * clean_counts / (1 - toxic_fraction)
    )


def _find_cue_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of words with a cue, retesting each cue on words no stronger cue covers."""
    has_cue = np.zeros(len(words.codes), bool)
    n_docs = len(is_toxic)
    toxic_fraction = words.counts[is_toxic].sum() / max(len(words.codes), 1)
    if not 0 < toxic_fraction < 1:
        return has_cue
    # Correct for multiple comparisons: roughly one feature is tested per vocabulary word.
    threshold = math.log(len(words.vocabulary)) + 1

    def score_features(
        features: np.ndarray, doc_indices: np.ndarray, n_features: int
    ) -> np.ndarray:
        toxic_counts, clean_counts = np.zeros((2, n_features))
        for totals, in_class in (
            (toxic_counts, is_toxic[doc_indices]),
            (clean_counts, ~is_toxic[doc_indices]),
        ):
            pairs = features[in_class].astype(np.int64) * n_docs + doc_indices[in_class]
            pairs, counts = np.unique(pairs, return_counts=True)
            totals += np.bincount(
                pairs // n_docs, np.minimum(counts, _MAX_COUNT_PER_DOCUMENT), n_features
            )
        return _log_likelihood_ratio(toxic_counts, clean_counts, toxic_fraction) * (
            toxic_counts > _MAX_COUNT_PER_DOCUMENT
        )

    candidates = []
    for values in crf.word_features(words):
        features = values.dictionary_encode().indices.to_numpy()[words.codes]
        scores = score_features(features, words.owners, len(values))
        word_indices = np.flatnonzero(scores[features] >= threshold)
        word_indices = word_indices[np.argsort(features[word_indices], kind="stable")]
        feature_ids, starts = np.unique(features[word_indices], return_index=True)
        candidates += zip(scores[feature_ids], np.split(word_indices, starts[1:]))
    for _, word_indices in sorted(candidates, key=lambda candidate: -candidate[0]):
        word_indices = word_indices[~has_cue[word_indices]]
        has_cue[word_indices] = (
            score_features(np.zeros_like(word_indices), words.owners[word_indices], 1)[
                0
            ]
            >= threshold
        )
    return has_cue


def _word_labels(words: Words, is_toxic: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Label words as toxic from annotated spans, or from cues in unannotated toxic documents."""
    needs_weak_labels = is_toxic & spans.is_null().to_numpy(zero_copy_only=False)
    weak_labels = _find_cue_words(words, is_toxic) & needs_weak_labels[words.owners]
    if not len(spans.flatten()):
        return weak_labels

    base_offsets = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    span_starts, span_ends = (
        np.sort(base_offsets + field.to_numpy()) for field in spans.flatten().flatten()
    )
    word_starts = (words.owners << 32) + words.offsets(words.owners, words.starts)
    word_ends = (words.owners << 32) + words.offsets(words.owners, words.ends)
    return weak_labels | (
        np.searchsorted(span_starts, word_ends)
        > np.searchsorted(span_ends, word_starts, "right")
    )


def _calibration_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and the log count and log percentage of toxic words.

    Marginals are squared so that small probabilities on clean words do not add up in long texts.
    """
    toxic_count = np.bincount(words.owners, marginals**2, len(words.counts))
    toxic_percent = 100 * toxic_count / (words.counts + _SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(toxic_count)), np.log1p(toxic_count), np.log1p(toxic_percent)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + 0.05 * coefficients @ coefficients
        )
        return (
            loss,
            (weights * (_sigmoid(logits) - is_toxic)) @ features + 0.1 * coefficients,
        )

    return crf.minimize(objective, np.zeros(features.shape[1]))


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level ``tagger`` and a logistic ``calibration`` that scores its summed marginals."""

    tagger: crf.SpanTagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the ``toxicity`` score and ``toxic_spans`` of each text."""
        words = Words(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(_calibration_features(words, marginals) @ self.calibration)
        toxic_indices = np.flatnonzero(marginals > 0.5)
        # Adding the text index leaves a gap between texts, so spans cannot cross text boundaries.
        is_boundary = (
            np.diff(toxic_indices + words.owners[toxic_indices], prepend=-2, append=-2)
            != 1
        )
        spans = words.spans(
            toxic_indices[is_boundary[:-1]], toxic_indices[is_boundary[1:]] + 1
        )
        return arrays.to_struct_array(
            toxicity=scores * (words.counts > 0), toxic_spans=spans
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample distinct texts from each class in hash order, up to the document and byte limits."""
    id_hash = xxhash64("doc_id")
    labels_by_class = (
        labels.filter(col("is_toxic") == value) for value in (True, False)
    )
    sampled_labels = union_all(
        df.orderBy(id_hash).limit(max_docs) for df in labels_by_class
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.withColumn("text", valid_text()).filter(
        octet_length("text") <= max_bytes
    )
    texts = texts.groupBy("is_toxic", "text").agg(
        F.min(struct(id_hash, "spans")).alias("first")
    )
    sort_key = xxhash64("first", "text").alias("turn")
    size = octet_length("text").alias("size")
    texts = materialize_as_table(
        texts.select(sort_key, size, "is_toxic", "text", "first.spans")
    )

    cumulative_bytes = (
        F.sum("size")
        .over(Window.partitionBy("is_toxic").orderBy("turn"))
        .alias("so_far")
    )
    within_budget = texts.select("is_toxic", "turn", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )
    return texts.join(broadcast(within_budget), ["is_toxic", "turn"], "left_semi")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans_column: str | None = None,
    max_docs: int = 2_000,
    max_bytes: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to the ``toxic`` flag in ``labels`` (0 is clean).

    ``spans_column`` optionally names a ``labels`` column of annotated ``start`` and ``end`` offsets.
    The model is fitted on a sample of at most ``max_docs`` whole documents and ``max_bytes`` of
    text per class, and calibrated to the class proportions among all labelled documents.

    Null ids, labels and texts are ignored, and texts are deduplicated. A document with conflicting
    labels is treated as toxic. With no labelled text, any text containing a word scores 0.5.
    """
    spans = col(spans_column) if spans_column else lit(None).cast(_SPANS_TYPE)
    spans = F.filter(spans, lambda span: span["start"] < span["end"])
    spans = transform(spans, lambda span: struct(span["start"], span["end"])).cast(
        _SPANS_TYPE
    )
    labels = materialize_as_table(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max(col("toxic").cast("boolean")).alias("is_toxic"),
            F.max(spans).alias("spans"),
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = (
        _sample_training_data(docs, labels, max_docs, max_bytes)
        .toArrow()
        .sort_by("turn")
    )
    words = Words(sample["text"].combine_chunks())
    is_toxic = sample["is_toxic"].to_numpy()
    tagger = crf.fit_tagger(
        words, _word_labels(words, is_toxic, sample["spans"].combine_chunks())
    )

    toxic_fraction = labels.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    weights = (
        np.where(is_toxic, toxic_fraction, 1 - toxic_fraction)
        * len(is_toxic)
        / class_sizes
    )
    features = _calibration_features(words, tagger.marginals(words))
    pa.default_memory_pool().release_unused()
    return ToxicityModel(tagger, _fit_calibration(features, is_toxic, weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans``, computed over the full ``text``.

    Reads no other column and requires no shuffle. A span is a run of consecutive words, each with
    a toxic probability above 0.5. Texts with no words, including null and empty ones, score 0.
    """
    predict_udf = arrays.sharded_udf(
        model.judge, f"toxicity double, toxic_spans {_SPANS_TYPE}"
    )
    return with_struct_fields(docs, predict_udf(valid_text()))
