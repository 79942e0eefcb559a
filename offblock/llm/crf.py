"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, the score of a tag sequence is the sum of its inside words' feature weights, plus
a transition weight (``coupling``) for each adjacent pair of inside words. Messages can then be
represented as odds, which cannot underflow regardless of text length. See Lafferty, McCallum and
Pereira (2001).
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.words import Words

_PREFIX_LENGTHS = range(3, 9)
_SUFFIX_LENGTHS = range(4, 6)

# Clip scores so that products of odds stay finite. Probabilities are already saturated here.
_MAX_SCORE = 100.0

# Approximate batch size for message passing. A text is never split across batches.
_WORDS_PER_BATCH = 200_000


def word_features(words: Words) -> Iterator[pa.Array]:
    """Yield one array of vocabulary features per template: lowercased word, prefix or suffix."""
    lowered = pc.utf8_lower(words.vocabulary)
    yield lowered
    yield from (pc.utf8_slice_codeunits(lowered, 0, size) for size in _PREFIX_LENGTHS)
    yield from (pc.utf8_slice_codeunits(lowered, -size) for size in _SUFFIX_LENGTHS)


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each word's forward message: the factor that preceding words apply to its odds.

    ``transitions[i]`` is the transition potential between word ``i`` and the next. The chain is
    split into chunks that are processed together in two vectorized passes: the first computes
    each chunk's transfer matrix, and the second propagates its actual incoming message.
    """
    size = len(odds)
    chunk_size = math.isqrt(size) // 4 + 1
    odds, transitions = (
        np.pad(values, (0, -size % chunk_size)).reshape(-1, chunk_size).T.copy()
        for values in (odds, transitions)
    )
    outside, inside = np.eye(2)[:, :, None].repeat(odds.shape[1], axis=2)
    for word_odds, transition in zip(odds, transitions):
        outside, inside = (
            outside + word_odds * inside,
            outside + word_odds * transition * inside,
        )
        scale = 1 / (outside[0] + outside[1])
        outside, inside = outside * scale, inside * scale

    incoming = [1.0]
    for a, b, c, d in np.vstack([inside, outside]).T.tolist():
        incoming.append((a + b * incoming[-1]) / (c + d * incoming[-1]))

    messages = np.empty_like(odds)
    message = np.array(incoming[:-1])
    for step, (word_odds, transition) in enumerate(zip(odds, transitions)):
        messages[step] = message
        message = (1 + word_odds * message * transition) / (1 + word_odds * message)
    return messages.T.ravel()[:size]


def forward_backward(
    scores: np.ndarray, coupling: float, has_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and posterior odds of each word being inside a span.

    Forward odds are conditioned on the text up to that word, posterior odds on the whole text.
    ``has_next`` is true where the next word belongs to the same text.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(has_next, math.exp(min(coupling, _MAX_SCORE)), 1.0)
    forward = odds * _forward_messages(odds, transitions)
    return (
        forward,
        forward * _forward_messages(odds[::-1], np.roll(transitions, 1)[::-1])[::-1],
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))

        while -gradient @ direction > 1e-5 * (1 + abs(value)):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction /= 2
        else:
            break
        history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def _continuation_mask(words: Words) -> np.ndarray:
    return np.diff(words.owners, append=-1) == 0


def _batch_slices(words: Words) -> list[slice]:
    target_offsets = np.arange(0, len(words.codes), _WORDS_PER_BATCH)
    boundaries = np.union1d(
        words.bounds[np.searchsorted(words.bounds, target_offsets)], words.bounds[-1:]
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF with one array of ``features`` and one of ``weights`` per feature template.

    Each weight array ends with an extra 0, which is used for unknown features.
    """

    features: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is inside a span."""
        scores = np.full(len(words.vocabulary), self.bias)
        for values, known_features, weights in zip(
            word_features(words), self.features, self.weights
        ):
            scores += weights[
                pc.fill_null(pc.index_in(values, known_features), -1).to_numpy()
            ]
        marginals = np.empty(len(words.codes))
        has_next = _continuation_mask(words)
        for batch in _batch_slices(words):
            _, odds = forward_backward(
                scores[words.codes[batch]], self.coupling, has_next[batch]
            )
            marginals[batch] = odds / (1 + odds)
        return marginals


def fit_tagger(
    words: Words, is_inside: np.ndarray, l2_penalty: float = 0.1
) -> SpanTagger:
    """Fit a tagger to the given tags by L2-regularized maximum likelihood.

    Only features that occur on at least one inside word get a weight, which keeps the model small.
    """
    inside_codes = np.unique(words.codes[is_inside])
    has_next = _continuation_mask(words)
    features, word_ids, weight_ids, offsets = [], [], [], [2]
    for values in word_features(words):
        features.append(pc.unique(values.take(inside_codes)))
        feature_ids = pc.fill_null(pc.index_in(values, features[-1]), -1).to_numpy()
        word_ids.append(np.flatnonzero(feature_ids >= 0))
        weight_ids.append(offsets[-1] + feature_ids[feature_ids >= 0])
        offsets.append(offsets[-1] + len(features[-1]))
    word_ids, weight_ids, vocab_size = (
        np.concatenate(word_ids),
        np.concatenate(weight_ids),
        len(words.vocabulary),
    )
    n_pairs = np.count_nonzero(is_inside & np.roll(is_inside, -1) & has_next)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = weights[:2]
        scores = bias + np.bincount(word_ids, weights[weight_ids], vocab_size)
        scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
        # The gradient is the expected feature counts minus the observed counts.
        loss = -coupling * n_pairs
        score_grad = np.zeros(vocab_size)
        coupling_grad = -n_pairs
        for batch in _batch_slices(words):
            codes = words.codes[batch]
            tags = is_inside[batch]
            batch_has_next = has_next[batch]
            forward, odds = forward_backward(scores[codes], coupling, batch_has_next)
            marginals = odds / (1 + odds)
            coupled_odds = forward * math.exp(min(coupling, _MAX_SCORE))
            loss += np.log1p(forward).sum() - scores[codes[tags]].sum()
            score_grad += np.bincount(codes, marginals - tags, vocab_size)
            coupling_grad += (
                np.roll(marginals, -1) * coupled_odds / (1 + coupled_odds)
            )[batch_has_next].sum()
        gradient = np.bincount(weight_ids, score_grad[word_ids], offsets[-1]).astype(
            float
        )
        gradient[:2] = score_grad.sum(), coupling_grad
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    initial_weights = np.zeros(offsets[-1])
    initial_weights[0] = math.log((is_inside.sum() + 1) / (len(is_inside) + 2))
    fitted = minimize(objective, initial_weights)
    weights = [
        np.append(template_weights, 0)
        for template_weights in np.split(fitted, offsets)[1:-1]
    ]
    return SpanTagger(features, weights, *fitted[:2])
