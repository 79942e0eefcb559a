"""What keeps fitting and judging models bounded as the tables grow. All rows are made up."""

import re
import threading
import time
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from offblock import runtime
from offblock.models import fitting, forests
from offblock.models.delay_model import DelayModel
from offblock.models.fitting import BOOSTED, FOREST, LOGISTIC, TrainingSet


def make_labelled_rows(spark, n_rows, n_features=3):
    features = [f"pmod(xxhash64(id, {n}), 100) / 7 AS x{n}" for n in range(n_features)]
    rows = spark.range(0, n_rows, 1, 2).selectExpr("id AS row_id", *features)
    return rows.selectExpr(
        "*", "bigint(x0 + pmod(xxhash64(row_id), 9) > 14) AS delay_label"
    )


def make_training_set(rows):
    return TrainingSet.of(rows, rows.columns[1:-1])


def test_scaled_vectors_need_no_method_too_long_to_compile(
    spark, configure, capsys, tmp_path
):
    make_labelled_rows(spark, 50, 60).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    scaling = make_training_set(rows).preprocessing(standardized=True)
    both = rows.select(
        scaling.vector(), *map(scaling.column, scaling.features)
    ).collect()
    assert all(vector.toArray().tolist() == columns for vector, *columns in both)

    configure({"spark.sql.adaptive.enabled": "false"})
    rows.select(scaling.vector()).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    ("n_rows", "most"), [(10**5, 400), (10**6, 100), (10**7, 20), (10**9, 20)]
)
def test_more_rows_mean_fewer_trees_at_a_time_and_never_fewer_in_all(n_rows, most):
    sizes = forests.group_sizes(400, n_rows)
    assert (max(sizes), sum(sizes)) == (most, 400)


def test_a_forest_grown_in_groups_averages_all_its_trees_after_reloading(
    spark, tmp_path
):
    rows = make_labelled_rows(spark, 600)
    with patch.multiple(forests, _MOST_ROWS_TIMES_TREES=1200, _FEWEST_TREES=1):
        fitted = make_training_set(rows).fit(FOREST.with_params(numTrees=5, maxDepth=3))
    loaded = DelayModel.load(spark, fitted.save(spark, f"{tmp_path}/forest").path)
    trees = fitted.classifier.trees

    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 5
    assert (loaded.classifier.getNumTrees, loaded.classifier.getSeed()) == (5, 42)
    assert sum(loaded.importances().values()) == pytest.approx(1)
    for row in loaded.predict(rows).take(5):
        votes = [tree.predictProbability(Vectors.dense(row[1:4]))[1] for tree in trees]
        assert row.prob_delay == pytest.approx(np.mean(votes))


def test_large_tables_are_laid_out_in_full_waves_of_tasks():
    counts = [
        BOOSTED.layout.n_partitions(n) for n in (1_000, 250_000, 1_300_000, 13_000_000)
    ]
    assert counts == [4, 4, 12, 60]


def test_a_linear_fit_gets_more_tasks_with_more_rows_and_leaves_the_session_as_it_was(
    spark,
):
    cores = spark.sparkContext.defaultParallelism
    with patch.object(runtime, "ROWS_PER_FILE", 10):
        rows = make_training_set(
            runtime.materialize_as_table(make_labelled_rows(spark, 60 * cores))
        )
    with (
        patch.object(fitting, "ROWS_PER_FILE", 10),
        patch.object(
            LOGISTIC.estimator, "fit", lambda _, given: given.rdd.getNumPartitions()
        ),
    ):
        assert rows.fit(LOGISTIC).classifier >= 3 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_fewer_models_are_fitted_side_by_side_as_the_rows_grow(spark):
    cores = spark.sparkContext.defaultParallelism
    per_core = (0, 10**3, 10**6, 10**8)
    assert [fitting.fits_at_once(spark, n_rows * cores) for n_rows in per_core] == [
        8,
        8,
        2,
        1,
    ]


def test_flights_are_read_with_other_route_counts_without_opening_the_stored_ones(
    feature_tables,
):
    ones = feature_tables.lookups.destination_counts.selectExpr(
        "airport", "dest_airport", "1L AS dest_freq"
    )
    rows = feature_tables.read(counts=runtime.materialize_as_table(ones))
    assert rows.selectExpr("max(dest_freq)").first()[0] == 1
    assert not any("destination_counts" in path for path in rows.inputFiles())


def test_grown_groups_of_trees_leave_no_shuffled_node_statistics_behind(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def shuffles():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    rows = make_labelled_rows(spark, 600)
    vector = make_training_set(rows).preprocessing(standardized=False).vector()
    estimator = FOREST.estimator(labelCol="delay_label", maxDepth=5)
    before, sizes = shuffles(), [1, 1]
    forests.fit_in_groups(estimator, rows.withColumn("features", vector), sizes)

    # Spark cleans up in the background, and may hold on to each group's count of the classes.
    deadline = time.monotonic() + 10
    while len(shuffles() - before) > len(sizes) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert len(shuffles() - before) <= len(sizes)


def test_two_groups_grow_at_once_while_they_fit_in_memory_and_give_the_same_forest(
    spark,
):
    rows = make_training_set(make_labelled_rows(spark, 600))
    recipe = FOREST.with_params(numTrees=2)
    both_begun = threading.Barrier(2, timeout=20)
    fit = FOREST.estimator.fit

    def fit_together(*arguments):
        both_begun.wait()
        return fit(*arguments)

    def trees():
        return rows.fit(recipe).classifier.toDebugString.partition("\n")[2]

    with patch.multiple(forests, _MOST_ROWS_TIMES_TREES=600, _FEWEST_TREES=1):
        with patch.object(FOREST.estimator, "fit", fit_together):
            together = trees()
        with patch.object(forests, "_ROWS_TIMES_TREES_PER_CORE", 0):
            assert trees() == together
    assert forests.max_concurrent_groups([20] * 20, n_rows=13_000_000, n_cores=12) == 1


def test_only_one_feature_of_a_scaled_vector_is_interpreted(spark):
    rows = runtime.materialize_as_table(make_labelled_rows(spark, 50))
    vectors = rows.select(
        make_training_set(rows).preprocessing(standardized=True).vector().alias("v")
    )
    plan = vectors._jdf.queryExecution().optimizedPlan().toString()
    [interpreted] = re.findall(r"transform\((.*)lambdafunction", plan)
    assert set(re.findall(r"\b(x\d)#", interpreted)) == {"x0"}


def test_logistic_probabilities_equal_those_of_mllib_without_building_vectors(spark):
    rows = make_labelled_rows(spark, 300)
    model = make_training_set(rows).fit(LOGISTIC)
    predicted = model.predict(rows.replace(0.0, None, model.features))
    assert "UDF" not in predicted._jdf.queryExecution().executedPlan().toString()

    vectors = predicted.withColumn("features", model.preprocessing.vector())
    both = model.classifier.transform(vectors).collect()
    expected = [row.probability[1] for row in both]
    assert [row.prob_delay for row in both] == pytest.approx(expected, abs=1e-14)
    assert (
        model.predict(rows.selectExpr("-200D AS x0", "x1", "x2")).first().prob_delay
        == 0
    )
