"""Jobs that validate and score requests and form entries, and format logged scores as responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions import responses
from fleetwear.functions.values import all_of, has_probability
from fleetwear.learning import fleet_serving
from fleetwear.learning.champion import Champion
from fleetwear.operators import categories, requests, traffic
from fleetwear.operators.runs import with_version_in_force
from fleetwear.schema import FEATURES, NUMERIC_FEATURES, SERVING_RANGES
from fleetwear.session import checkpoint, run_concurrently
from fleetwear.sources.tables import read_table
from fleetwear.sources.workspace import Workspace


def validate_request_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw requests into typed records, list the fields that fail validation and quarantine invalid records."""
    records_df = requests.request_records(_read_validated_requests(spark, data_dir))
    routed_df = records_df.withColumn(
        "destination", F.when(F.col("is_valid"), "valid").otherwise("quarantine")
    )
    published_df = Workspace.open(spark, output_dir).publish(
        routed_df, "tables/request_records", ["destination"]
    )
    return published_df.drop("destination")


def request_admission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each request as a whole, and quarantine rejected requests with the rejection reason."""
    published_df = _publish_validated_requests(
        _read_validated_requests(spark, data_dir), Workspace.open(spark, output_dir)
    )
    return published_df.select("request_id", "outcome", "n_records", "n_invalid")


def batch_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw requests and score the accepted ones with the workspace's saved champion model."""
    workspace = Workspace.open(spark, output_dir)
    champion = Champion.load_or_train(
        workspace, read_table(spark, data_dir, "computers")
    )
    validated_df = _publish_validated_requests(
        _read_validated_requests(spark, data_dir), workspace
    )
    return workspace.publish(champion.answer(validated_df), "tables/responses")


def encode_form_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the display labels in form entries as category codes and write the entries as JSON scoring records."""
    entries_df = _read_encoded_entries(spark, data_dir)
    export_dir = Workspace.open(spark, output_dir).path("exports/form_records")
    entries_df.filter("encoded").select(*FEATURES).write.mode("overwrite").json(
        export_dir, ignoreNullFields=False
    )
    return entries_df


def form_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode, validate and score form entries with the saved champion model, and return a verdict for each."""
    champion = Champion.load_or_train(
        Workspace.open(spark, output_dir), read_table(spark, data_dir, "computers")
    )
    is_valid = all_of(
        SERVING_RANGES[name].holds(F.col(name)) for name in NUMERIC_FEATURES
    )
    status = (
        F.when(~F.col("encoded"), "unknown_label")
        .when(~is_valid, "invalid")
        .otherwise("scored")
    )
    return (
        champion.score(
            _read_encoded_entries(spark, data_dir).withColumn("status", status)
        )
        .withColumn(
            "probability", F.when(F.col("status") == "scored", F.col("probability"))
        )
        .select(
            "entry_id",
            "status",
            responses.shown_probability().alias("probability"),
            responses.verdict().alias("verdict"),
        )
    )


def serve_registered_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each fleet's traffic with its registered champion as of request time, and quarantine unscored records."""
    workspace = Workspace.open(spark, output_dir)
    predictions_df = read_table(spark, data_dir, "served_predictions")
    records_df = traffic.deduplicate_predictions(
        predictions_df, "fleet_id", "requested_at", *FEATURES
    )
    models, routed_df = run_concurrently(
        spark,
        lambda: fleet_serving.serving_models(
            workspace, read_table(spark, data_dir, "computers")
        ),
        lambda: checkpoint(
            fleet_serving.route_records(
                records_df, read_table(spark, data_dir, "model_versions")
            )
        ),
    )
    responses_df, unscored_df = run_concurrently(
        spark,
        lambda: workspace.publish(
            fleet_serving.build_responses(routed_df, models), "tables/fleet_responses"
        ),
        lambda: workspace.publish(
            routed_df.filter(F.isnull("model_used")), "quarantine/unanswered_records"
        ),
    )
    rejected_df = unscored_df.select("prediction_id", "registry_version", "status")
    return responses_df.unionByName(rejected_df, allowMissingColumns=True)


def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses from logged scores: decision, rounded probability and the model version at request time."""
    scores_df = _read_logged_scores(spark, data_dir, "fleet_id", "requested_at")
    version_label = responses.version_label(
        F.col("model_name"), F.col("registry_version")
    )
    versioned_df = with_version_in_force(
        scores_df, read_table(spark, data_dir, "model_versions")
    )
    return versioned_df.select(
        "prediction_id", *responses.response_columns(version_label)
    )


def verdict_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged score as a message for the computer's owner: verdict, percentage and inputs."""
    return _read_logged_scores(spark, data_dir, *NUMERIC_FEATURES).select(
        "prediction_id",
        responses.verdict().alias("verdict"),
        responses.probability_text().alias("probability_text"),
        responses.inputs_text().alias("inputs_text"),
    )


def top_risk_computers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten computers with the highest replacement risk in each fleet, based on their latest score."""
    return traffic.riskiest_computers(read_table(spark, data_dir, "served_predictions"))


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.admit(
        requests.distinct_requests(read_table(spark, data_dir, "score_requests"))
    )


def _publish_validated_requests(
    validated_df: DataFrame, workspace: Workspace
) -> DataFrame:
    destination = F.when(F.col("outcome") == requests.ACCEPTED, "accepted").otherwise(
        "quarantine"
    )
    return workspace.publish(
        validated_df.withColumn("destination", destination),
        "tables/requests",
        ["destination"],
    )


def _read_encoded_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries_df = read_table(spark, data_dir, "form_entries")
    return categories.encode(
        entries_df, read_table(spark, data_dir, "category_labels")
    ).select("entry_id", *FEATURES, "encoded")


def _read_logged_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    scored_df = read_table(spark, data_dir, "served_predictions").filter(
        has_probability()
    )
    return traffic.deduplicate_predictions(scored_df, "probability", *columns)
