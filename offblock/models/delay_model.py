"""A fitted classifier bundled with the preprocessing and metadata needed for inference."""

from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, lit

from offblock.models.preprocessing import Preprocessing
from offblock.settings import FEATURES
from offblock.sources import files

_CLASSIFIERS = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}


@dataclass(frozen=True)
class DelayModel:
    """A classifier with its preprocessing, training data manifest and metrics.

    ``n_partitions`` is the training partition count, which is needed to reproduce a tree model.
    ``path`` and ``classifier_path`` are set once the model has been saved or loaded.
    """

    name: str
    classifier: ProbabilisticClassificationModel
    preprocessing: Preprocessing
    manifest: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, Any] = field(default_factory=dict)
    n_partitions: int | None = None
    path: str | None = None
    classifier_path: str | None = None

    @property
    def features(self) -> list[str]:
        """The model's input feature columns, in order."""
        return self.preprocessing.features

    def predict(self, df: DataFrame, with_leaves: bool = False) -> DataFrame:
        """Add a ``prob_delay`` column to a DataFrame of raw (unimputed, unscaled) features.

        If ``with_leaves`` is set, also add ``leaves``, the predicted leaf index for each tree.
        """
        classifier = self.classifier
        if self._is_binomial and not with_leaves:
            return df.select(
                *df.columns, self._logistic_probability().alias("prob_delay")
            )
        features_df = df.withColumn(
            classifier.getFeaturesCol(), self.preprocessing.vector()
        )
        output_cols = [
            vector_to_array(classifier.getProbabilityCol())[1].alias("prob_delay")
        ]
        params = {}
        if with_leaves:
            params[classifier.leafCol] = "leaves"
            output_cols.append(
                vector_to_array("leaves").cast("array<int>").alias("leaves")
            )
        return classifier.transform(features_df, params).select(
            *df.columns, *output_cols
        )

    @property
    def _is_binomial(self) -> bool:
        model = self.classifier
        return (
            isinstance(model, LogisticRegressionModel)
            and model.coefficientMatrix.numRows == 1
        )

    def _logistic_probability(self) -> Column:
        # MLlib would convert three vectors per row, which costs more than the dot product itself.
        weights = self.classifier.coefficients.toArray().tolist()
        terms = (
            x * w for x, w in zip(self.preprocessing.columns(), weights, strict=True)
        )
        # Use MLlib's form of the sigmoid so that probabilities near 0 round the same way.
        return 1 - 1 / (1 + exp(sum(terms) + lit(self.classifier.intercept)))

    def coefficients(self) -> dict[str, float]:
        """Return the logistic model's coefficient for each scaled feature, plus the intercept."""
        weights = self.classifier.coefficients.toArray().tolist()
        return dict(zip(self.features, weights)) | {
            "intercept": self.classifier.intercept
        }

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances in descending order; empty for non-tree models."""
        if isinstance(self.classifier, LogisticRegressionModel):
            return {}
        importances = zip(
            self.features, self.classifier.featureImportances.toArray().tolist()
        )
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))

    def save(self, spark: SparkSession, path: str) -> "DelayModel":
        """Save the model to a new directory, writing the model card last as a completion marker."""
        saved_model = replace(self, path=path, classifier_path=f"{path}/classifier")
        self.classifier.save(saved_model.classifier_path)
        model_card = {
            "name": self.name,
            "preprocessing": asdict(self.preprocessing),
            "manifest": self.manifest,
            "metrics": self.metrics,
            "n_partitions": self.n_partitions,
        }
        files.create_json(spark, f"{path}/card.json", model_card)
        return saved_model

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, fallback_features: list[str] | None = None
    ) -> "DelayModel":
        """Load a saved model without requiring its training data.

        Plain MLlib model directories, which have no model card, are also supported. These use
        ``fallback_features`` (by default ``FEATURES``, in order) without imputation or scaling.
        """
        if files.exists(spark, f"{path}/card.json"):
            model_card = files.read_json(spark, f"{path}/card.json")
            model_card["preprocessing"] = Preprocessing(**model_card["preprocessing"])
            classifier_path = f"{path}/classifier"
        else:
            preprocessing = Preprocessing(fallback_features or list(FEATURES))
            model_card = {
                "name": _infer_classifier_name(spark, path),
                "preprocessing": preprocessing,
            }
            classifier_path = path
        classifier = _CLASSIFIERS[model_card["name"]].load(classifier_path)
        return cls(
            classifier=classifier,
            path=path,
            classifier_path=classifier_path,
            **model_card,
        )


def _infer_classifier_name(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"{path} holds no complete model.")
    saved_class = spark.read.json(f"{path}/metadata").first()["class"]
    for name, model_class in _CLASSIFIERS.items():
        if saved_class.endswith(f".{model_class.__name__}"):
            return name
    raise ValueError(
        f"{path} holds a {saved_class}, which is not a supported delay classifier."
    )
