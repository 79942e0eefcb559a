"""Imputation and scaling of feature columns for classifiers."""

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, expr, transform

from offblock.functions.numeric import EPSILON


@dataclass(frozen=True)
class Preprocessing:
    """A model's ordered features and the training statistics used to impute and scale them.

    Features without a fill value are imputed with 0. Features without a scale are left unscaled.
    """

    features: list[str]
    fill_values: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    def column(self, feature: str) -> Column:
        """Return the imputed and scaled column for one feature."""
        imputed = self._filled(feature)
        if feature not in self.scales:
            return expr(imputed)
        scaled = f"({imputed} - {self.means[feature]!r}D) / {self.scales[feature]!r}D"
        return expr(_snap_to_zero(scaled))

    def columns(self) -> list[Column]:
        """Return all imputed and scaled features in order, for use in a single expression."""
        cols = [self.column(name) for name in self.features]
        # Whole-stage codegen would fuse these with the scan into one method too large for the JVM
        # to compile. A lambda prevents that, so the generated code is split into small methods.
        # The lambda's input is evaluated in interpreted mode, so only one feature is wrapped.
        return [transform(array(first), lambda x: x)[0] for first in cols[:1]] + cols[
            1:
        ]

    def vector(self) -> Column:
        """Assemble all features, in order, into an MLlib vector column."""
        return array_to_vector(array(*self.columns()))

    def _filled(self, feature: str) -> str:
        return f"coalesce(double({feature}), {self.fill_values.get(feature, 0.0)!r}D)"


def _snap_to_zero(scaled: str) -> str:
    # A constant feature must scale to exactly 0, or the solver would fit its floating-point noise.
    return f"if(abs({scaled}) < {EPSILON}D, 0D, {scaled})"
