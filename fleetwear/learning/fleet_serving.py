"""Score each record with the champion model registered for its fleet at request time."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.responses import shown_probability
from fleetwear.functions.values import out_of_range_columns, is_flagged
from fleetwear.learning.champion import Champion, load_model, train_and_save
from fleetwear.learning.classifiers import COMPACT_BOOSTING, COMPACT_FOREST
from fleetwear.operators.asof import asof_join
from fleetwear.operators.runs import read_summaries
from fleetwear.schema import BOOSTED_TREES, FOREST, SERVING_RANGES, TARGET
from fleetwear.session import map_concurrently
from fleetwear.sources.workspace import Workspace

SCORED = "scored"

_MODEL_DIR = "serving_models"
_MODEL_SETTINGS = {FOREST: COMPACT_FOREST, BOOSTED_TREES: COMPACT_BOOSTING}


def serving_models(
    workspace: Workspace, computers_df: DataFrame
) -> dict[str, Champion]:
    """Load the saved model of each type, training them first if the workspace has no model directory."""
    spark = workspace.spark
    model_dir = workspace.child(_MODEL_DIR)
    if not workspace.exists(_MODEL_DIR):
        map_concurrently(
            spark,
            lambda name: train_and_save(
                model_dir.child(name), _MODEL_SETTINGS[name], computers_df
            ),
            _MODEL_SETTINGS,
        )
    models = map_concurrently(
        spark,
        lambda name: Champion(*load_model(model_dir.child(name)), name),
        _MODEL_SETTINGS,
    )
    return dict(zip(_MODEL_SETTINGS, models, strict=True))


def route_records(df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add the ``registry_version`` as of request time, the ``status`` and, for 'scored' rows, ``model_used``.

    If that version's summary is missing, the record is not scored; there is no fallback to an older version.
    """
    joined_df = asof_join(
        df,
        read_summaries(registry_df, "registered_at"),
        ["fleet_id"],
        row_time="requested_at",
        fact_time="registered_at",
        pick=F.struct("registry_version", "model_to_load"),
        name="champion",
    )
    status = (
        F.when(F.isnull("champion"), "no_champion")
        .when(F.isnull("champion.model_to_load"), "no_summary")
        .when(out_of_range_columns(SERVING_RANGES) != "", "invalid")
        .otherwise(SCORED)
    )
    model_used = F.when(
        F.col("status") == SCORED, F.col("champion.model_to_load")
    ).alias("model_used")
    return joined_df.withColumn("status", status).select(
        *df.columns, "champion.registry_version", "status", model_used
    )


def build_responses(routed_df: DataFrame, models: Mapping[str, Champion]) -> DataFrame:
    """Score each record that has a ``model_used`` and return the response columns."""
    scored_dfs = (
        model.score(routed_df.filter(F.col("model_used") == name))
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs).select(
        "prediction_id",
        "registry_version",
        "status",
        "model_used",
        shown_probability().alias("probability"),
        is_flagged().alias(TARGET),
    )
