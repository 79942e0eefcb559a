"""Train, compare and save delay models using stored feature tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from offblock.models.delay_model import DelayModel
from offblock.models.fitting import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    RECIPES,
    Recipe,
    TrainingSet,
    class_sizes,
    require_both_classes,
)
from offblock.models.trees import add_contributions
from offblock.operators import evaluation
from offblock.operators.keyed import union_all
from offblock.plans.preparation import FeatureTables, prepared_tables
from offblock.runtime import (
    checkpoint_rows,
    new_scratch_path,
    run_concurrently,
    create_small_dataframe,
)
from offblock.settings import ALERT_THRESHOLD, TRAIN
from offblock.sources.outputs import OutputFolder

METRICS = "metrics"
VALIDATION_SCORES = "validation_scores"

_MODEL_KEY = ("model_name",)


def model_artifact_name(name: str) -> str:
    """Return the artifact name of a saved model in an output folder."""
    return f"{name}_model"


def alert_label(threshold: float = ALERT_THRESHOLD) -> Column:
    """Return 1 where the unrounded ``prob_delay`` is at or above the threshold, else 0."""
    return (col("prob_delay") >= threshold).cast("long").alias("label")


def score_holdout(model: DelayModel, df: DataFrame, **tags: object) -> DataFrame:
    """Return each row's predicted ``score`` and true ``label``, with ``tags`` as literal columns."""
    return model.predict(df).select(
        *[lit(value).alias(name) for name, value in tags.items()],
        "row_id",
        "airport",
        "flight_date",
        col("delay_label").alias("label"),
        col("prob_delay").alias("score"),
    )


def build_checked_training_set(
    train: DataFrame, validation: DataFrame, features: Sequence[str]
) -> TrainingSet:
    """Build the training set after checking that the validation split contains both classes."""
    require_both_classes(class_sizes(validation), "validation")
    return TrainingSet.of(train, features)


def build_importance_table(
    spark: SparkSession, models: Sequence[DelayModel], k: int = 15
) -> DataFrame:
    """Return the top ``k`` features by importance for each tree model."""
    rows = [
        (model.name, rank, feature, importance)
        for model in models
        for rank, (feature, importance) in enumerate(
            list(model.importances().items())[:k], start=1
        )
    ]
    schema = "model_name string, rank_no bigint, feature string, importance double"
    return create_small_dataframe(spark, rows, schema)


def train_models(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    recipes: Sequence[Recipe] = RECIPES,
) -> DataFrame:
    """Train models on stored feature tables and return their validation metrics.

    Writes each model, its validation probabilities, the metrics as JSON, and the curve,
    calibration, confusion and importance tables to the output folder.
    """
    tables = FeatureTables.load(spark, features_dir)
    training_set = build_checked_training_set(
        tables.train, tables.validation, tables.features
    )
    models = training_set.fit_all(recipes)

    output = OutputFolder.replacing(spark, output_dir)
    score_dfs = (
        score_holdout(model, tables.validation, model_name=model.name)
        for model in models
    )
    output.write(VALIDATION_SCORES, union_all(score_dfs))
    thresholds_df = checkpoint_rows(
        evaluation.threshold_table(output.read(VALIDATION_SCORES), _MODEL_KEY)
    )
    metrics_df = evaluation.model_metrics(thresholds_df, _MODEL_KEY)
    ranked_df = evaluation.flag_best_candidate(
        metrics_df, "model_name", ["n_rows"], evaluation.MODEL_PREFERENCE
    )
    summary_df = ranked_df.selectExpr(
        "model_name",
        f"{training_set.n_rows}L AS n_train",
        "n_rows AS n_val",
        f"{len(training_set.features)}L AS n_features",
        "base_rate",
        *evaluation.summary_columns(),
        "lift",
        "is_best",
    )
    reports = [
        (METRICS, summary_df, "json"),
        (
            "pr_curve",
            evaluation.precision_recall_curve(thresholds_df, _MODEL_KEY),
            "parquet",
        ),
        ("roc_curve", evaluation.roc_points(thresholds_df, _MODEL_KEY), "parquet"),
        ("calibration", evaluation.calibration(thresholds_df, _MODEL_KEY), "json"),
        (
            "confusion",
            evaluation.compute_confusion_counts(metrics_df, _MODEL_KEY),
            "json",
        ),
        ("importance", build_importance_table(spark, models), "json"),
    ]
    run_concurrently(spark, lambda report: output.write(*report), reports)

    metrics_by_model = {
        row.model_name: row.asDict() for row in output.read(METRICS).collect()
    }

    def save_model(model: DelayModel) -> None:
        model_with_metadata = replace(
            model, manifest=tables.manifest, metrics=metrics_by_model[model.name]
        )
        model_with_metadata.save(spark, output.reserve(model_artifact_name(model.name)))

    run_concurrently(spark, save_model, models)
    output.publish()
    return output.read(METRICS)


def train_and_compare(
    spark: SparkSession, data_dir: str, recipes: Sequence[Recipe] = RECIPES
) -> DataFrame:
    """Prepare features, fit and save all three classifiers, and flag the best one."""
    features_dir = prepared_tables(spark, data_dir).output.path
    return train_models(spark, features_dir, new_scratch_path(spark, "models"), recipes)


def train_boosted(
    spark: SparkSession, data_dir: str, recipe: Recipe = BOOSTED
) -> DataFrame:
    """Retrain and save only the boosted model, and report its validation metrics."""
    return train_and_compare(spark, data_dir, [recipe]).select(
        "model_name",
        "n_train",
        "n_val",
        "n_features",
        "pr_auc",
        "roc_auc",
        "brier",
        "f1_05",
        "p_05",
        "r_05",
        "opt_threshold_f1",
        "opt_f1",
        "opt_p",
        "opt_r",
    )


def fit_and_save(
    tables: FeatureTables, recipe: Recipe, path: str | None = None
) -> DelayModel:
    """Fit and save one model without evaluating it on the validation split."""
    spark = tables.output.spark
    model = TrainingSet.of(tables.train, tables.features).fit(recipe)
    model_with_metadata = replace(model, manifest=tables.manifest)
    return model_with_metadata.save(
        spark, path or new_scratch_path(spark, model_artifact_name(recipe.name))
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits as linear model inputs: imputed, standardized and class-weighted."""
    tables = prepared_tables(spark, data_dir)
    training_set = TrainingSet.of(tables.train, tables.features)
    preprocessing = training_set.preprocessing(standardized=True)
    null_double = lit(None).cast("double")
    return tables.rows.select(
        "row_id",
        "split",
        "delay_label",
        when(col("split") == TRAIN, training_set.balancing_weight()).alias("weight"),
        *[
            (
                preprocessing.column(name)
                if name in training_set.features
                else null_double
            ).alias(name)
            for name in tables.features
        ],
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced logistic model, and report its coefficients."""
    model = fit_and_save(prepared_tables(spark, data_dir), LOGISTIC)
    return create_small_dataframe(
        spark, model.coefficients().items(), "term string, coefficient double"
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, recipe: Recipe = FOREST
) -> DataFrame:
    """Fit and save the class-balanced random forest, and score the validation split."""
    tables = prepared_tables(spark, data_dir)
    predictions_df = fit_and_save(tables, recipe).predict(tables.validation)
    return predictions_df.select("row_id", "delay_label", "prob_delay", alert_label())


def top_feature_importance(
    spark: SparkSession, data_dir: str, recipes: Sequence[Recipe] = (FOREST, BOOSTED)
) -> DataFrame:
    """Return the top 15 features by importance for the random forest and the boosted model."""
    tables = prepared_tables(spark, data_dir)
    training_set = TrainingSet.of(tables.train, tables.features)
    return build_importance_table(spark, training_set.fit_all(recipes))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation split with the logistic model before and after a save and reload."""
    tables = prepared_tables(spark, data_dir)
    model = TrainingSet.of(tables.train, tables.features).fit(LOGISTIC)
    scores_df = checkpoint_rows(
        score_holdout(model, tables.validation, model_name=model.name)
    )
    summary_df = evaluation.evaluate(scores_df, _MODEL_KEY).selectExpr(
        *evaluation.summary_columns()
    )
    metrics = row.asDict() if (row := summary_df.first()) else {}
    model_with_metadata = replace(model, manifest=tables.manifest, metrics=metrics)
    path = model_with_metadata.save(
        spark, new_scratch_path(spark, model_artifact_name(model.name))
    ).path

    before_reload_df = model.predict(tables.validation).withColumnRenamed(
        "prob_delay", "prob_fitted"
    )
    after_reload_df = DelayModel.load(spark, path).predict(before_reload_df)
    prob_loaded = col("prob_delay").alias("prob_loaded")
    return after_reload_df.select(
        "row_id", "delay_label", "prob_fitted", prob_loaded, alert_label()
    )


def compute_feature_contributions(model: DelayModel, df: DataFrame) -> DataFrame:
    """Return one row per flight and feature, ranked by descending absolute contribution.

    For each flight, ``base_value`` and the contributions sum to ``prob_delay`` for a random
    forest, and to its log-odds for a boosted model.
    """
    contribution_structs = ", ".join(
        f"struct(-abs(contributions[{index}]) AS weakness, '{name}' AS feature, "
        f"double({name}) AS feature_value, contributions[{index}] AS contribution)"
        for index, name in enumerate(model.features)
    )
    ranked_contributions = expr(
        f"posexplode(sort_array(array({contribution_structs}))) AS (position, reason)"
    )
    return (
        add_contributions(df, model)
        .select(
            "row_id",
            "airport",
            "prob_delay",
            alert_label(),
            "base_value",
            ranked_contributions,
        )
        .selectExpr(
            "* EXCEPT (position, reason)",
            "position + 1L AS rank_no",
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, recipe: Recipe = FOREST
) -> DataFrame:
    """Fit and save the random forest, and return feature contributions for validation flights."""
    tables = prepared_tables(spark, data_dir)
    return compute_feature_contributions(
        fit_and_save(tables, recipe), tables.validation
    )
