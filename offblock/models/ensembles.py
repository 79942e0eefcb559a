"""Conversion of trained trees to native MLlib ensemble models."""

import json
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame

from offblock.runtime import new_scratch_path, create_small_dataframe

Ensemble = TypeVar("Ensemble", RandomForestClassificationModel, GBTClassificationModel)

NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""

_TREE_CLASSES = {
    RandomForestClassificationModel: "classification.DecisionTreeClassificationModel",
    GBTClassificationModel: "regression.DecisionTreeRegressionModel",
}


def build_ensemble(
    model_class: type[Ensemble],
    estimator: Estimator,
    nodes_df: DataFrame,
    tree_weights: Sequence[float],
    n_features: int,
) -> Ensemble:
    """Write nodes as a saved model and load it, since MLlib has no other way to import trees."""
    spark = nodes_df.sparkSession
    path = new_scratch_path(spark, "trees")
    package = "org.apache.spark.ml"
    tree_metadata = {
        "class": f"{package}.{_TREE_CLASSES[model_class]}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "paramMap": {"maxDepth": estimator.getMaxDepth()},
        "defaultParamMap": {},
    }
    tree_rows = [
        (
            tree_id,
            json.dumps(tree_metadata | {"uid": f"{estimator.uid}_{tree_id}"}),
            weight,
        )
        for tree_id, weight in enumerate(tree_weights)
    ]
    model_metadata = {
        "class": f"{package}.classification.{model_class.__name__}",
        "numTrees": len(tree_rows),
    }
    model_metadata |= {"numFeatures": n_features, "numClasses": 2}

    nodes_df.write.parquet(f"{path}/data")
    create_small_dataframe(
        spark, tree_rows, "_1 int, _2 string, _3 double"
    ).write.parquet(f"{path}/treesMetadata")
    DefaultParamsWriter.saveMetadata(estimator, path, spark, model_metadata)
    return model_class.load(path)
