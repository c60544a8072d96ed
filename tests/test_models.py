"""Tests for model training, persistence and tuning on synthetic data with a known signal."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, session_settings, stop
from tierwise.models.boosting import (
    SingleClassError,
    fit_classifier,
    find_early_stopping_rounds,
)
from tierwise.models.settings import Boosting
from tierwise.operators.metrics import roc_auc
from tierwise.operators.sampling import mark_holdout
from tierwise.plans.editions import ensure_trained
from tierwise.runtime import materialize
from tierwise.sources.files import CommitLog

SMALL_BOOSTING = Boosting(trees=8)


def hash_noise(salt):
    return F.pmod(F.xxhash64("customer_id", F.lit(salt)), F.lit(1_000)) / 1_000


@pytest.fixture(scope="module")
def planted(spark):
    """Build data whose label depends on ``assets.1`` and ``channel``. Other features are noise, constant or nearly unique."""
    customers_df = spark.range(4_000).toDF("customer_id")
    df = customers_df.withColumns(
        {
            "yyyymm": (F.col("customer_id") % 2 + 1).cast("int"),
            "assets.1": F.when(hash_noise("gap") < 0.05, float("nan")).otherwise(
                hash_noise("assets")
            ),
            "channel": F.when(hash_noise("channel") < 0.3, "app").when(
                hash_noise("channel") < 0.9, "phone"
            ),
            "serial": F.col("customer_id").cast("string"),
            "fee_txt": F.when(
                hash_noise("fee") < 0.9, hash_noise("rate").cast("string")
            ).otherwise("N/A"),
            "constant": F.lit(1),
            "y": (
                hash_noise("assets")
                + (hash_noise("channel") < 0.3).cast("int") / 2
                + hash_noise("luck") / 2
                > 1.2
            ).cast("int"),
        }
    )
    return materialize(df)


@pytest.fixture(scope="module")
def classifier(planted):
    return fit_classifier(planted.filter("yyyymm = 1"), SMALL_BOOSTING)


def collect_scores(classifier, df):
    return dict(classifier.score(df).select("customer_id", "score").collect())


def test_classifier_learns_informative_features(classifier, planted):
    importances = classifier.importances()
    assert {feature for feature, _ in importances[:2]} == {"assets.1", "channel"}
    assert sum(importance for _, importance in importances) == pytest.approx(1)
    assert dict(importances)["constant"] == dict(importances)["serial"] == 0
    assert (
        roc_auc(classifier.score(planted.filter("yyyymm = 2")), ["yyyymm"]).first().auc
        > 0.9
    )


def test_fit_is_independent_of_row_order(classifier, planted):
    shuffled_df = (
        planted.filter("yyyymm = 1").orderBy(F.desc("customer_id")).repartition(3)
    )
    assert collect_scores(
        fit_classifier(shuffled_df, SMALL_BOOSTING), planted
    ) == collect_scores(classifier, planted)


def test_explicit_feature_list_is_equivalent_to_dropping_other_columns(planted):
    features = ["channel", "assets.1"]
    params = Boosting(trees=2)
    subset_model = fit_classifier(planted.drop("serial", "fee_txt", "constant"), params)
    assert subset_model.nodes == fit_classifier(planted, params, features).nodes


def test_fit_is_independent_of_session_config_partitioning_and_execution_plan(
    spark, monkeypatch
):
    df = (
        spark.range(70_000)
        .toDF("customer_id")
        .withColumns({name: hash_noise(name) for name in "abc"})
    )
    y = (
        hash_noise("a")
        + hash_noise("b") * hash_noise("luck")
        + F.col("customer_id") % 7 / 10
        > 1.2
    )
    df = df.withColumns(
        {
            "yyyymm": F.lit(1),
            "y": y.cast("int"),
            "branch": F.expr("string(customer_id % 700)"),
        }
    )
    df = df.withColumn("is_holdout", hash_noise("side") < 0.1)
    params = Boosting(trees=3, edge_rows=5_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        baseline_model = fit_classifier(df.repartition(4), params)
    monkeypatch.setattr("tierwise.models.examples.BLOCK_ROWS", 1_000)
    monkeypatch.setattr("tierwise.models.examples.BLOCKS_PER_TASK", 3)
    monkeypatch.setattr("tierwise.models.passes.MAX_COLLECTED_CELLS", 0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert fit_classifier(df.repartition(64), params) == baseline_model
    assert dict(baseline_model.importances())["branch"] > 0


def make_labeled_customers(spark, num_rows, num_categories, label):
    customers_df = spark.range(num_rows).selectExpr(
        "id AS customer_id", f"string(id % {num_categories}) AS branch"
    )
    return customers_df.withColumns(
        {
            "yyyymm": F.expr(f"int(customer_id div {num_categories} % 2)"),
            "y": label.cast("int"),
        }
    )


def test_categorical_split_separates_all_300_categories(spark):
    df = make_labeled_customers(spark, 30_000, 300, F.xxhash64("branch") % 2 == 0)
    model = fit_classifier(df.filter("yyyymm = 0"), Boosting(trees=3))
    test_df = df.filter("yyyymm = 1")
    categories_by_label = [
        {row.branch for row in test_df.filter(F.col("y") == y).collect()}
        for y in (0, 1)
    ]
    assert set(model.nodes[0].left_categories) in categories_by_label
    assert roc_auc(model.score(test_df), ["yyyymm"]).first().auc > 0.99


def test_learns_categorical_feature_from_about_40_positives(spark):
    df = make_labeled_customers(
        spark,
        12_000,
        60,
        F.col("branch").isin("7", "8", "9") & (hash_noise("luck") < 0.13),
    )
    train_df = df.filter("yyyymm = 0").withColumn("age", hash_noise("age"))
    assert 30 < train_df.filter("y = 1").count() < 50
    scored_df = fit_classifier(train_df, Boosting(trees=3)).score(
        df.filter("yyyymm = 1").withColumn("age", hash_noise("age"))
    )
    assert roc_auc(scored_df, ["yyyymm"]).first().auc > 0.9


def test_scoring_handles_unseen_categories_and_missing_features(classifier, planted):
    unseen_scores = collect_scores(
        classifier, planted.withColumn("channel", F.lit("kiosk"))
    )
    assert all(0 <= score <= 1 for score in unseen_scores.values())
    zero_filled_df = planted.withColumn("assets.1", F.lit(0))
    assert collect_scores(classifier, planted.drop("assets.1")) == collect_scores(
        classifier, zero_filled_df
    )


def test_fit_rejects_single_class_but_accepts_one_row_per_class(planted):
    with pytest.raises(SingleClassError):
        fit_classifier(planted.filter("y = 0"), SMALL_BOOSTING)
    two_row_df = (
        planted.filter("y = 0").limit(1).union(planted.filter("y = 1").limit(1))
    )
    for min_hessian, expected_distinct_scores in ((0.25, 2), (0.5, 1)):
        model = fit_classifier(
            materialize(two_row_df),
            Boosting(trees=2, subsample=1, min_leaf_hessian=min_hessian),
        )
        assert (
            len(set(collect_scores(model, two_row_df).values()))
            == expected_distinct_scores
        )


def test_model_versions_are_saved_atomically_and_ordered_numerically(
    classifier, planted, workspace, monkeypatch
):
    store = workspace.models
    for version in ("1.10", "1.9"):
        store.edition("fund", "all", version).classifier.save(classifier)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "commit", stop)
        store.edition("fund", "all", "2.1").classifier.save(classifier)

    assert store.editions("fund", "all") == ["1.9", "1.10"]
    assert collect_scores(
        store.newest("fund", "all").classifier.load(), planted
    ) == collect_scores(classifier, planted)
    assert ensure_trained(store.edition("fund", "all", "1.9"), planted.limit(0))
    with pytest.raises(LookupError):
        store.edition("fund", "all", "2.1").classifier.load()


def test_holdout_rows_are_used_only_for_early_stopping(classifier, planted, workspace):
    flipped_holdout_df = planted.withColumns(
        {"is_holdout": F.expr("yyyymm = 2"), "y": F.expr("if(yyyymm = 2, 1 - y, y)")}
    )
    assert collect_scores(
        fit_classifier(flipped_holdout_df, replace(SMALL_BOOSTING, patience=None)),
        planted,
    ) == collect_scores(classifier, planted)
    full_sample_params = replace(SMALL_BOOSTING, subsample=1)
    early_stopped_model = fit_classifier(flipped_holdout_df, full_sample_params)
    assert early_stopped_model.tree_count == 1
    single_tree_model = fit_classifier(
        planted.filter("yyyymm = 1"), replace(full_sample_params, trees=1)
    )
    artifact = workspace.models.edition("fund", "all", "1.1").classifier
    artifact.save(early_stopped_model)
    assert (
        collect_scores(artifact.load(), planted)
        == collect_scores(single_tree_model, planted)
        and artifact.load().boosting == full_sample_params
    )


def test_early_stopping_keeps_earliest_best_round():
    assert find_early_stopping_rounds([0.6, 0.8, 0.8, 0.7, 0.9], patience=2) == (2, 4)
    assert find_early_stopping_rounds([0.6, 0.8, 0.8, 0.7, 0.9], patience=3) == (5, 5)
