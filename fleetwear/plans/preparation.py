"""Jobs that prepare labelled records for training: train/test splitting, scaling and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.values import has_features, has_label
from fleetwear.learning.champion import load_scaler, save_preprocessing
from fleetwear.learning.folds import Folds
from fleetwear.operators import neighbours, splitting
from fleetwear.operators.oversampling import find_minority, synthetic_minority
from fleetwear.operators.scaling import (
    Scaler,
    is_trainable,
    compute_scaler_stats,
    filter_trainable,
)
from fleetwear.operators.traffic import deduplicate_predictions
from fleetwear.schema import FEATURES, TARGET
from fleetwear.session import run_concurrently
from fleetwear.sources.tables import read_table
from fleetwear.sources.workspace import Workspace, observe_metrics

PREPARED_FOLDER = "prepared"

_FOLDS_TABLE = f"{PREPARED_FOLDER}/folds"


def write_training_data(computers_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the oversampled folds and their scaler, quarantine untrainable rows and return the folds."""
    untrainable_df, quarantine_observation = observe_metrics(
        computers_df.filter(~is_trainable()), set_aside_rows=F.count("*")
    )
    folds, _ = run_concurrently(
        workspace.spark,
        lambda: Folds.split(computers_df).oversampled(),
        lambda: workspace.publish(untrainable_df, "quarantine/untrainable_computers"),
    )
    prepared_df, fold_observation = observe_metrics(
        folds.together().select(
            "fold", "computer_id", "base_id", "neighbour_id", *FEATURES, TARGET
        ),
        **splitting.fold_sizes(),
    )
    published_df = workspace.publish(prepared_df, _FOLDS_TABLE, ["fold"])
    save_preprocessing(workspace.child(PREPARED_FOLDER), folds.scaler)
    workspace.record(
        "prepare_training_data", **quarantine_observation.get, **fold_observation.get
    )
    return published_df


def read_training_data(workspace: Workspace) -> DataFrame:
    """Read the folds written by :func:`write_training_data`."""
    workspace.require(f"{_FOLDS_TABLE}/_SUCCESS")
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"computer_id bigint, base_id bigint, neighbour_id bigint, {feature_ddl}, {TARGET} int, fold string"
    return workspace.spark.read.schema(schema).parquet(workspace.path(_FOLDS_TABLE))


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, standardise and oversample the labelled data, in that order, to prevent test data leakage."""
    return write_training_data(
        read_table(spark, data_dir, "computers"), Workspace.open(spark, output_dir)
    )


def fold_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows in the prepared folds and check that no test computer leaks into training.

    Audits the workspace's folds, preparing them first if they do not exist.
    """
    workspace = Workspace.open(spark, output_dir)
    if not workspace.exists(f"{_FOLDS_TABLE}/_SUCCESS"):
        write_training_data(read_table(spark, data_dir, "computers"), workspace)
    return splitting.audit_folds(read_training_data(workspace))


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the feature vector and target of each computer with complete features, in the saved feature order."""
    workspace = Workspace.open(spark, output_dir)
    feature_spec = workspace.once(
        "models/feature_order.json", lambda: {"features": FEATURES, "target": TARGET}
    )
    return (
        read_table(spark, data_dir, "computers")
        .filter(has_features(feature_spec["features"]))
        .select(
            "computer_id",
            F.array(
                *(F.col(name).cast("double") for name in feature_spec["features"])
            ).alias("features"),
            F.when(has_label(), F.col(feature_spec["target"])).alias("target"),
        )
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled data 80/20 at random, with exactly that proportion in each class."""
    split_df = splitting.stratified_split(read_table(spark, data_dir, "computers"))
    return _publish_split(
        split_df, Workspace.open(spark, output_dir), "stratified_split"
    )


def stable_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled data 80/20 deterministically, so fold assignments do not change as data is added."""
    split_df = (
        read_table(spark, data_dir, "computers")
        .filter(has_label())
        .withColumn("fold", splitting.stable_fold())
    )
    return _publish_split(split_df, Workspace.open(spark, output_dir), "stable_split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's class imbalance and balanced class weights."""
    return splitting.class_balance(read_table(spark, data_dir, "computers"), "fleet_id")


def holdout_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's test computers whose features also occur in its training data."""
    holdout_df = read_table(spark, data_dir, "holdout_scores")
    return splitting.feature_leaks(
        holdout_df, read_table(spark, data_dir, "computers"), "run_id"
    )


def scaler_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one standard scaler per fleet, save the statistics and return the saved table."""
    stats_df = compute_scaler_stats(
        filter_trainable(read_table(spark, data_dir, "computers")), ["fleet_id"]
    )
    return Workspace.open(spark, output_dir).publish(stats_df, "models/fleet_scalers")


def scale_served_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on the labelled data, then reload it to standardise the serving records."""
    scaler_workspace = Workspace.open(spark, output_dir).child("models/serving_scaler")
    save_preprocessing(
        scaler_workspace,
        Scaler.fit(filter_trainable(read_table(spark, data_dir, "computers"))),
    )
    return load_scaler(scaler_workspace).apply(
        deduplicate_predictions(
            read_table(spark, data_dir, "served_predictions"), *FEATURES
        )
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each computer in the minority class."""
    return _find_minority_neighbours(
        read_table(spark, data_dir, "computers"), neighbours.EXACT
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each computer in the minority class, using a narrower search."""
    return _find_minority_neighbours(
        read_table(spark, data_dir, "computers"), neighbours.APPROXIMATE
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority records, in original units and with lineage, to balance the classes."""
    trainable_df = filter_trainable(read_table(spark, data_dir, "computers"))
    return synthetic_minority(trainable_df, Scaler.fit(trainable_df).scales)


def _find_minority_neighbours(computers_df: DataFrame, reach: float) -> DataFrame:
    trainable_df = filter_trainable(computers_df)
    minority_df = find_minority(trainable_df, FEATURES).members
    return neighbours.neighbour_pairs(
        neighbours.nearest_neighbours(
            minority_df, Scaler.fit(trainable_df).scales, reach=reach
        )
    )


def _publish_split(split_df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    observed_df, observation = observe_metrics(
        split_df.select("computer_id", TARGET, "fold"), **splitting.fold_sizes()
    )
    published_df = workspace.publish(observed_df, f"tables/{name}")
    workspace.record(name, **observation.get)
    return published_df
