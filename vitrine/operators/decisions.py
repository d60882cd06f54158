"""Score message pairs into show-or-hide decisions, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.stats import predicted_class
from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import PairFeatures
from vitrine.models.scoring import margin
from vitrine.operators.features import missing_input_names
from vitrine.operators.messages import (
    filter_valid_messages,
    parse_messages,
    serialize_message,
)
from vitrine.operators.profiles import filter_complete_profiles, get_latest_profiles
from vitrine.schemas import INPUT_TOPICS, PREDICTION

MISSING_INPUT_POLICIES = ("missing", "zero", "error")


def score_pairs(
    pairs_df: DataFrame,
    model: TreeEnsemble,
    token: str | None,
    on_absent: str = "missing",
) -> DataFrame:
    """Add ``margin``, ``value`` (1 to show), ``token`` and ``message`` columns to each pair.

    ``on_absent`` sets how missing inputs are handled: 'missing' follows each tree's default branch,
    'zero' imputes 0, and 'error' fails the job.
    """
    if on_absent not in MISSING_INPUT_POLICIES:
        raise ValueError(
            f"on_absent must be one of {MISSING_INPUT_POLICIES}, not {on_absent!r}"
        )
    if on_absent == "error":
        missing_inputs = missing_input_names(model)
        error_message = F.format_string(
            "customer %d lacks %s", "uuid", F.array_join(missing_inputs, ", ")
        )
        pairs_df = pairs_df.filter(
            F.assert_true(F.size(missing_inputs) == 0, error_message).isNull()
        )
    layout = PairFeatures(absent=0 if on_absent == "zero" else None)
    scored_df = pairs_df.withColumn("margin", margin(model, layout))
    decision_cols = {
        "value": predicted_class(F.col("margin")),
        "token": F.lit(token).cast("string"),
    }
    return scored_df.withColumns(decision_cols).withColumn(
        "message", serialize_message(PREDICTION)
    )


def recommend(log_df: DataFrame, model: TreeEnsemble, token: str | None) -> DataFrame:
    """Return one decision per customer from their latest message per topic; missing counts are 0."""
    profiles_df = filter_complete_profiles(
        get_latest_profiles(
            filter_valid_messages(parse_messages(log_df, *INPUT_TOPICS))
        )
    )
    return score_pairs(profiles_df, model, token, on_absent="zero").select(
        "uuid", "value", "token"
    )
