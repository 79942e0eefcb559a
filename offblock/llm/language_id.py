"""Language identification with interpolated Kneser-Ney character models.

Texts are normalized to lowercase letters, with each run of other characters collapsed to one
space. Spark counts the 4-grams of all training texts and derives the continuation counts of the
lower-order n-grams (Chen and Goodman, 1999). An n-gram is four UTF-16 code units packed into one
long, with the last in the lowest bits, so suffixes and contexts are bit masks and shifts.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from offblock.llm import arrays
from offblock.llm.frames import valid_text, with_struct_fields
from offblock.operators.keyed import attach, count_by, sum_by, union_all
from offblock.runtime import materialize_as_table

UNDETERMINED = "und"

_NGRAM_ORDER = 4
_UNIT_BITS = 16
_SPACE = ord(" ")

# One fold is held out from a separate calibration model to measure how unseen texts score.
_CALIBRATION_FOLDS = 5
# Above this length, a text's cross-entropy varies more with topic than with sampling noise.
_LONG_TEXT_CHARS = 400
# Converts an interquartile range to the standard deviation of a normal distribution.
_IQR_TO_STDDEV = 0.7413
# Lower bound, so that a small, low-variance calibration set does not make every text an outlier.
_MIN_DEVIATION_BITS = 0.05

_PREDICTION_SCHEMA = (
    "best_lang string, confidence double, cross_entropy double, n_scored long"
)


def _build_letter_table() -> np.ndarray:
    """Map each UTF-16 code unit to lowercase if a letter, mark or surrogate, else to a space."""
    categories = (
        (unit, unicodedata.category(unit)) for unit in map(chr, range(2**_UNIT_BITS))
    )
    normalized = (
        unit.lower()[0] if category[0] in "LM" or category == "Cs" else " "
        for unit, category in categories
    )
    return np.fromiter(map(ord, normalized), np.uint16)


def _extract_ngrams(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offsets into that array."""
    pad_len = _NGRAM_ORDER - 1
    padded = [
        f"{' ' * pad_len}{text or ''} ".encode("utf-16-le")
        for text in texts.to_pylist()
    ]
    starts = arrays.sizes_to_offsets([len(text) // 2 for text in padded])[:-1]
    units = letter_table.take(np.frombuffer(b"".join(padded), "<u2"))
    units[starts[:, None] + np.arange(pad_len)] = 0
    is_space = units == _SPACE
    units = units.compress(np.append(True, ~(is_space[1:] & is_space[:-1])))

    # Pack the n-grams with a strided view: one overlapping big-endian long per code unit.
    packed = np.ndarray(
        len(units) - pad_len, ">i8", units.astype(">u2"), strides=2
    ).astype(np.int64)
    starts = np.flatnonzero(units == 0)[::pad_len] - pad_len * np.arange(len(texts))
    ngrams = packed[units[pad_len:] != 0]
    return ngrams, np.append(starts, len(ngrams))


class _SortedHashMap:
    """A read-only map from longs to numbers, using binary search over sorted key hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = arrays.hash_uint64(keys.view(np.uint64))
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = arrays.hash_uint64(keys)
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


class CharacterModel:
    """A character n-gram model for one language.

    Built from rows of ``order``, ``gram`` and ``share`` (the discounted probability).
    """

    def __init__(self, entries: pd.DataFrame) -> None:
        self._orders = []
        for order in range(1, _NGRAM_ORDER + 1):
            order_entries = entries[entries["order"] == order].sort_values("gram")
            ngrams = order_entries["gram"].to_numpy().view(np.uint64)
            probs = order_entries["share"].to_numpy()
            contexts, context_ids = np.unique(
                ngrams >> np.uint64(_UNIT_BITS), return_inverse=True
            )
            backoff_weights = 1 - np.bincount(context_ids, probs, len(contexts))
            self._orders.append(
                (
                    _SortedHashMap(ngrams, probs, 0),
                    _SortedHashMap(contexts, backoff_weights, 1),
                )
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        result = np.full(len(ngrams), 2.0**-_UNIT_BITS)
        for order, (probs, backoff_weights) in enumerate(self._orders, start=1):
            suffixes = ngrams.view(np.uint64) & np.uint64(2 ** (_UNIT_BITS * order) - 1)
            result = (
                probs[suffixes]
                + backoff_weights[suffixes >> np.uint64(_UNIT_BITS)] * result
            )
        return result


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character ``models`` and their calibration statistics.

    ``usual`` is each language's baseline: the median cross-entropy of its held-out texts.
    ``deviation`` estimates a long text's standard deviation from that baseline, in bits.
    """

    models: dict[str, CharacterModel]
    letters: np.ndarray
    usual: dict[str, float] | None = None
    deviation: float = _MIN_DEVIATION_BITS

    def _fits(self, texts: pa.Array) -> pa.StructArray:
        ngrams, offsets = _extract_ngrams(texts, self.letters)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        costs = (
            -np.log2(model.probabilities(distinct)) for model in self.models.values()
        )
        bits = np.array(
            [np.add.reduceat(cost.take(codes), offsets[:-1]) for cost in costs]
        )
        min_bits = bits.min(axis=0)
        lengths = np.diff(offsets)
        return arrays.to_struct_array(
            best_lang=pa.array(list(self.models)).take(bits.argmin(axis=0)),
            confidence=1 / np.exp2(min_bits - bits).sum(axis=0),
            cross_entropy=min_bits / lengths,
            n_scored=lengths,
        )

    def best_fit(self) -> Column:
        """Return a struct of each text's best language, posterior, cross-entropy and length."""
        undetermined = expr(f"struct('{UNDETERMINED}', 0, NULL, 0)").cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
        if not self.models:
            return undetermined
        prediction = arrays.sharded_udf(self._fits, _PREDICTION_SCHEMA)(valid_text())
        return when(_has_letter(), prediction).otherwise(undetermined)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _excess_entropy(baselines: dict[str, float]) -> Column:
    """Return the cross-entropy above the best language's baseline, normalized to a long text."""
    values = lit(list(baselines.values())).cast("array<double>")
    baseline_by_lang = map_from_arrays(
        lit(list(baselines)).cast("array<string>"), values
    )
    excess = col("cross_entropy") - try_element_at(baseline_by_lang, col("best_lang"))
    return excess * sqrt(col("n_scored") / (col("n_scored") + _LONG_TEXT_CHARS))


def _count_ngrams(texts: DataFrame, letter_table: np.ndarray) -> DataFrame:
    """Compute Kneser-Ney counts ``n`` at every ``order`` for the final and calibration models."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.select(["lang", "is_spared"])
                .to_pandas()
                .groupby(["lang", "is_spared"])
            )
            for (lang, is_held_out), rows in groups.indices.items():
                group_texts = batch["text"].take(rows)
                for shard in arrays.iter_shards(group_texts):
                    ngrams, counts = pc.value_counts(
                        _extract_ngrams(group_texts[shard], letter_table)[0]
                    ).flatten()
                    labels = [
                        pa.repeat(value, len(ngrams))
                        for value in (lang, bool(is_held_out))
                    ]
                    yield pa.record_batch(
                        [*labels, ngrams, counts], ["lang", "spared", "gram", "n"]
                    )

    keys = ["is_final", "lang", "gram"]
    is_final_expr = "explode(if(spared, array(true), array(true, false))) AS is_final"
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, spared boolean, gram long, n long"
    )
    counts = materialize_as_table(
        sum_by(partial_counts.selectExpr(is_final_expr, "lang", "gram", "n"), keys)
    )
    counts_by_order = [counts.withColumn("order", lit(_NGRAM_ORDER))]
    for order in reversed(range(1, _NGRAM_ORDER)):
        suffix = col("gram").bitwiseAND(2 ** (_UNIT_BITS * order) - 1)
        counts = count_by(counts.withColumn("gram", suffix), keys, "n")
        counts_by_order.append(counts.withColumn("order", lit(order)))
    return materialize_as_table(union_all(counts_by_order))


def _discounted_probabilities(counts: DataFrame, max_grams: int) -> pd.DataFrame:
    """Collect up to ``max_grams`` n-grams per model with their discounted probability ``share``."""
    count_bucket = floor(log2("n"))
    histogram = sorted(
        counts.where("is_final").groupBy(count_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (bucket for (bucket, _), n in zip(histogram, running_totals) if n > max_grams),
        -1,
    )

    group_keys = ["is_final", "lang", "order"]
    n1, n2 = (count_if(col("n") == frequency) + 1 for frequency in (1, 2))
    discounts = counts.groupBy(*group_keys).agg((n1 / (n1 + 2 * n2)).alias("discount"))
    counts = counts.withColumn("context", shiftrightunsigned("gram", _UNIT_BITS))
    context_totals = counts.groupBy("context", *group_keys).agg(
        F.sum("n").alias("total")
    )
    frequent_ngrams = attach(
        counts.where(count_bucket > cutoff), context_totals, ["context", *group_keys]
    )
    entries = frequent_ngrams.drop("context").toArrow().to_pandas()
    entries = entries.merge(discounts.toArrow().to_pandas(), on=group_keys)
    return entries.assign(share=(entries["n"] - entries["discount"]) / entries["total"])


def fit_language_model(docs: DataFrame, max_grams: int = 2_000_000) -> LanguageModel:
    """Train on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Rows are not deduplicated. The model is sent to the tasks, so it is limited to ``max_grams``
    n-grams; beyond that, the rarest are pruned and their probability mass backs off to lower
    orders. If there are no usable rows, the model contains no languages.

    The rejection threshold is calibrated on a held-out fifth of the texts, scored by a model
    trained on the rest.
    """
    letter_table = _build_letter_table()
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    texts = docs.where(col("lang").isNotNull() & _has_letter())
    texts = texts.select(
        "lang", is_held_out.alias("is_spared"), valid_text().alias("text")
    )
    entries = _discounted_probabilities(_count_ngrams(texts, letter_table), max_grams)

    def build_model(model_entries: pd.DataFrame) -> LanguageModel:
        models = {
            lang: CharacterModel(lang_entries)
            for lang, lang_entries in model_entries.groupby("lang")
        }
        return LanguageModel(models, letter_table)

    calibration_model = build_model(entries[~entries["is_final"]])
    predictions = with_struct_fields(
        texts.where("is_spared"), calibration_model.best_fit()
    )
    predictions = materialize_as_table(
        predictions.where("best_lang = lang AND n_scored > 0").drop("text")
    )
    baselines = dict(
        predictions.groupBy("lang")
        .agg(percentile_approx("cross_entropy", 0.5))
        .collect()
    )
    q1, q3 = predictions.agg(
        percentile_approx(_excess_entropy(baselines), [0.25, 0.75])
    ).first()[0] or (0, 0)
    deviation = max(_IQR_TO_STDDEV * (q3 - q1), _MIN_DEVIATION_BITS)
    return replace(
        build_model(entries[entries["is_final"]]), usual=baselines, deviation=deviation
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, max_deviations: float = 6.0
) -> DataFrame:
    """Add the predicted language of each full ``text``. No other column is read.

    ``best_lang`` is the language with the lowest ``cross_entropy``, in bits per character over
    ``n_scored`` characters, with ties broken by name. ``confidence`` is its posterior probability.
    ``language`` equals ``best_lang``, or ``und`` if the length-adjusted cross-entropy is more than
    ``max_deviations`` standard deviations above that language's held-out baseline. A language
    without calibration texts is never rejected. A text that is null or has no letters gets ``und``
    in both columns, with confidence 0.
    """
    is_outlier = _excess_entropy(model.usual or {}) > max_deviations * model.deviation
    language = when(is_outlier, UNDETERMINED).otherwise(col("best_lang"))
    return with_struct_fields(docs, model.best_fit()).withColumn("language", language)
