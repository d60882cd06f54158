"""Jobs that design, run and analyse the A/B tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.audiences import gender
from vitrine.operators import uplift
from vitrine.operators.participants import compute_experiment_health
from vitrine.operators.purchases import payments
from vitrine.plans.inputs import (
    load_participant_outcomes,
    load_participants,
    create_log_replay,
    create_purchase_replay,
)
from vitrine.schemas import DEMOGRAPHIC
from vitrine.sources.tables import read_table, overwrite_partitions, save_table
from vitrine.streaming.experiments import (
    get_assignment_table,
    read_current_verdicts,
    enrol_visitor_stream,
    maintain_verdicts,
)
from vitrine.workspace import resolve_output_dir


def _read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments")


def _read_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = read_table(spark, data_dir, "session_features")
    return features_df.select(
        F.col("idx").alias("uuid"), gender().alias("gender")
    ).distinct()


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the required sample size per gender from spend variance before any experiment began.

    Returns the customers needed per arm under the default design, per gender and for 'all'.
    """
    earliest_start = (
        _read_experiments(spark, data_dir).select(F.min("starts_at")).scalar()
    )
    prior_purchases_df = read_table(spark, data_dir, "purchases").filter(
        F.col("purchased_at") < earliest_start
    )
    return uplift.estimate_sample_size_by_segment(
        _read_genders(spark, data_dir), payments(prior_purchases_df), "gender"
    )


def assign_arms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrol visitors from the stream into every running experiment, with stable arm assignment.

    Returns one row per experiment and customer, enrolled at their first visit within its period.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_log_replay(spark, data_dir, work_dir, DEMOGRAPHIC)
    replay.run(
        enrol_visitor_stream(stream_df, _read_experiments(spark, data_dir), work_dir)
    )
    return get_assignment_table(spark, work_dir).read()


def experiment_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each participant's arm and spend to a table partitioned by experiment.

    Spend is summed from the participant's first enrolment to the experiment's end, net of returns.
    """
    outcomes_df = load_participant_outcomes(spark, data_dir).withColumn(
        "spend", F.col("spend").cast("decimal(20,2)")
    )
    return overwrite_partitions(
        outcomes_df,
        f"{resolve_output_dir(spark, output_dir)}/outcomes",
        "experiment_id",
    )


def experiment_readout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each experiment's required and actual sample size, uplift and verdict.

    An experiment succeeds if treatment spend exceeds control spend in a one-sided z-test at the
    experiment's significance level.
    """
    comparison_df = uplift.compare_arms(
        load_participant_outcomes(spark, data_dir), "experiment_id"
    )
    verdicts_df = uplift.compute_verdicts(
        _read_experiments(spark, data_dir), comparison_df
    )
    return save_table(verdicts_df, f"{resolve_output_dir(spark, output_dir)}/verdicts")


def experiment_verdict_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each experiment's verdict from the purchase stream, across restarts.

    Late-arriving purchases are included and duplicates are ignored, so the final verdicts match
    ``experiment_readout``.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_purchase_replay(spark, data_dir, work_dir)
    participants_df = load_participants(spark, data_dir)
    replay.run(
        maintain_verdicts(
            stream_df, _read_experiments(spark, data_dir), participants_df, work_dir
        )
    )
    return read_current_verdicts(spark, work_dir)


def experiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's cumulative sample size, uplift and test statistic by day.

    Returns one row per experiment and day of its period, as of the end of that day.
    """
    participants_df = load_participants(spark, data_dir)
    purchases_df = read_table(spark, data_dir, "purchases")
    return uplift.compare_arms_daily(
        _read_experiments(spark, data_dir), participants_df, purchases_df
    )


def experiment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect by segment, running each experiment's test per gender."""
    outcomes_df = load_participant_outcomes(spark, data_dir).join(
        _read_genders(spark, data_dir), "uuid", "left"
    )
    return uplift.compare_arms(
        outcomes_df.fillna("other", "gender"), "experiment_id", "gender"
    )


def experiment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check experiments for sample ratio mismatch, customers in both arms and shared participants.

    Returns one row per experiment. A participant is shared if they also take part in another
    experiment whose period overlaps.
    """
    return compute_experiment_health(
        _read_experiments(spark, data_dir), read_table(spark, data_dir, "enrolments")
    )


def experiment_adjusted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's CUPED-adjusted uplift, using prior spend to reduce variance.

    Returns one row per experiment with participants. ``theta`` is the regression coefficient on
    prior spend.
    """
    adjusted_df = uplift.compare_arms_cuped(
        load_participant_outcomes(spark, data_dir, prior=True)
    )
    return adjusted_df.select("experiment_id", "theta", "uplift", "z")


def uplift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each uplift, since spend is highly non-normal.

    Returns one row per experiment that has participants in both arms.
    """
    return uplift.bootstrap_uplift(load_participant_outcomes(spark, data_dir))
