"""Newton's method solver for logistic regression on large tables.

With a few dozen features, the Hessian of the loss is small enough for every task to aggregate
along with the gradient. Newton's method then needs a tenth as many passes as MLlib's solver,
and rows do not have to be converted to vector objects first.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row

from offblock.functions.numeric import EPSILON
from offblock.models.preprocessing import Preprocessing

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this row count, Python worker startup costs more than the saved passes.
_FEWEST_ROWS = 1_000_000

_SUPPORTED_PARAMS = {
    "labelCol",
    "weightCol",
    "regParam",
    "maxIter",
    "tol",
    "standardization",
}


def suits(estimator: object, n_rows: int) -> bool:
    """Check that :func:`fit` supports the estimator and has enough rows to help."""
    return (
        isinstance(estimator, LogisticRegression)
        and n_rows >= _FEWEST_ROWS
        and {param.name for param in estimator.params if estimator.isSet(param)}
        <= _SUPPORTED_PARAMS
        and estimator.getRegParam() > 0
        and not estimator.getStandardization()
    )


def _pack_batches(
    fill_values: list[float], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Impute nulls and serialize each batch to one binary value, using uint8 where lossless."""
    for batch in batches:
        columns = []
        for column, fill_value in zip(batch.columns, fill_values, strict=True):
            values = (
                column.cast(pa.float64(), safe=False).fill_null(fill_value).to_numpy()
            )
            if not np.isfinite(values).all():
                raise ValueError(
                    "A logistic model needs labels, and features that are finite."
                )
            downcast = values.clip(0, 255).astype(np.uint8)
            columns.append(downcast if np.array_equal(downcast, values) else values)
        yield pa.record_batch([[pickle.dumps(columns)]], ["block"])


def _block_loss_and_derivatives(
    scaling: np.ndarray,
    class_weights: np.ndarray,
    ridge: np.ndarray,
    beta: np.ndarray,
    packed: Row,
) -> np.ndarray:
    """Return a block's contribution to the regularized loss, gradient and Hessian, flattened."""
    labels, *features = pickle.loads(packed.block)
    weights = class_weights.take(labels)
    x = np.ones((len(beta), len(labels)))
    for scaled, values, (mean, scale) in zip(x, features, scaling):
        np.multiply(values - mean, 1 / scale, out=scaled)
        scaled[np.abs(scaled) < EPSILON] = 0
    margins, penalty = beta @ x, ridge * weights.sum()
    softplus = np.logaddexp(0, margins)
    p = np.exp(margins - softplus)
    loss = weights @ (softplus - labels * margins) + penalty @ beta**2 / 2
    gradient = x @ (weights * (p - labels)) + penalty * beta
    x *= np.sqrt(weights * p * (1 - p))
    return np.hstack([loss, gradient, (x @ x.T + np.diag(penalty)).ravel()])


def _minimize_loss(
    objective: Callable, n_terms: int, max_iter: int, tolerance: float
) -> np.ndarray:
    """Run Newton's method and return the coefficients followed by the intercept.

    Any step that increases the loss is halved and retried.
    """
    beta = np.zeros(n_terms)
    step = np.zeros(n_terms)
    best_loss = np.inf
    for _ in range(max_iter):
        [loss], gradient, hessian = np.split(objective(beta + step), [1, 1 + n_terms])
        if loss > best_loss:
            step /= 2
            continue
        beta, best_loss = beta + step, loss
        step = -np.linalg.solve(hessian.reshape(n_terms, n_terms), gradient)
        if -gradient @ step <= tolerance * loss:
            return beta + step
    return beta


def fit(
    estimator: LogisticRegression,
    df: DataFrame,
    preprocessing: Preprocessing,
    class_weights: tuple[float, float],
) -> LogisticRegressionModel:
    """Minimize the estimator's objective. Features in ``df`` must not yet be imputed or scaled."""
    names = preprocessing.features
    means = preprocessing.means
    scales = preprocessing.scales
    scaling = np.array(
        [(means.get(name, 0.0), scales.get(name, 1.0)) for name in names]
    )
    ridge = np.append(np.full(len(names), estimator.getRegParam()), 0)
    pack = partial(
        _pack_batches,
        [np.nan, *[preprocessing.fill_values.get(name, 0.0) for name in names]],
    )
    packed = df.select(estimator.getLabelCol(), *names).mapInArrow(pack, "block binary")
    blocks = packed.rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate_objective(beta: np.ndarray) -> np.ndarray:
        evaluate_block = partial(
            _block_loss_and_derivatives, scaling, np.array(class_weights), ridge, beta
        )
        return blocks.map(evaluate_block).reduce(np.add)

    try:
        beta = _minimize_loss(
            evaluate_objective, len(ridge), estimator.getMaxIter(), estimator.getTol()
        )
    finally:
        blocks.unpersist()

    # Only the JVM class can be constructed from coefficients.
    java_model = estimator._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        Vectors.dense(beta[:-1]),
        float(beta[-1]),
    )
    model = estimator._copyValues(LogisticRegressionModel(java_model))
    model._transfer_params_to_java()
    return model
