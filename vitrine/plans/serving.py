"""Jobs that score customers from the stored topic logs: streaming, across restarts and in batch."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.clock import timestamp_ntz_lit
from vitrine.models.pmml import ModelFileError
from vitrine.operators.decisions import score_pairs
from vitrine.operators.pairing import (
    PAIR_KEY,
    get_completed_pairs,
    compute_wait_outcomes,
)
from vitrine.operators.skew import equal_frequency_segments
from vitrine.plans.inputs import (
    split_log_by_validity,
    load_exported_model,
    install_model,
    iter_weekly_messages,
    create_deployment_replay,
    create_log_replay,
    load_stored_model,
    load_stored_models,
)
from vitrine.schemas import INPUT_TOPICS, TOPIC_NAMES
from vitrine.sources.tables import read_table, overwrite_partitions
from vitrine.sources.topics import RECORD_SEQ_TYPE, JsonFolder, RecordArchive
from vitrine.streaming.customers import rescore_week, get_customer_decision_table
from vitrine.streaming.replay import LogReplay, run_until_caught_up
from vitrine.streaming.serving import (
    DeploymentConfig,
    read_decision_log,
    serve,
    serve_stream,
    serve_with_shadow,
    read_shadow_log,
)
from vitrine.workspace import resolve_output_dir

RELEASE_TIME = datetime(2025, 3, 17)

_logger = logging.getLogger(__name__)


def _prepare_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_name: str,
    token: str | None,
    from_latest: bool = False,
) -> tuple[LogReplay, DeploymentConfig]:
    work_dir = resolve_output_dir(spark, output_dir)
    model_path = install_model(spark, data_dir, model_name, work_dir)
    return create_deployment_replay(
        spark, data_dir, work_dir, model_path, token, from_latest
    )


def recommendations_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "live",
    token: str | None = "exp1",
) -> DataFrame:
    """Score the paired input streams with an exported model and return the published decisions.

    Every pair produces one decision, even if its value is 0. Absent features are treated as
    missing values.
    """
    replay, deployment = _prepare_deployment(
        spark, data_dir, output_dir, model_name, token
    )
    replay.run(serve(spark, deployment))
    return read_decision_log(spark, deployment.work_dir).select(
        *PAIR_KEY, "value", "message"
    )


def recommendations_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "pilot",
    token: str | None = "exp1",
    stop_at: datetime = RELEASE_TIME,
) -> DataFrame:
    """Serve until ``stop_at``, restart from the checkpoint, and tag each decision with its run.

    ``carried`` flags the pairs whose first message was pending during the restart.
    """
    replay, deployment = _prepare_deployment(
        spark, data_dir, output_dir, model_name, token
    )
    is_before_stop = F.col("arrived_at") < timestamp_ntz_lit(stop_at)
    replay.run(serve(spark, deployment), is_before_stop, at_least=1)
    restarted_job = serve(spark, deployment)
    replay.run(restarted_job, at_least=1)
    if run_until_caught_up(restarted_job):
        raise RuntimeError("the job had not caught up with its topics")
    is_after_restart = F.col("completed_at") >= timestamp_ntz_lit(stop_at)
    return read_decision_log(spark, deployment.work_dir).select(
        *PAIR_KEY,
        "value",
        F.when(is_after_restart, 2).otherwise(1).alias("run_no"),
        (is_after_restart & (F.col("opened_at") < timestamp_ntz_lit(stop_at))).alias(
            "carried"
        ),
    )


def recommendations_from_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "pilot",
    token: str | None = None,
    start_at: datetime = RELEASE_TIME,
) -> DataFrame:
    """Start a new deployment at ``start_at``, skipping the existing backlog of both topics.

    Returns one decision per pair of later messages. If no token is given, it is published as null.
    """
    replay, deployment = _prepare_deployment(
        spark, data_dir, output_dir, model_name, token, from_latest=True
    )
    list(
        replay.deliveries(F.col("arrived_at") < timestamp_ntz_lit(start_at), at_least=1)
    )
    replay.run(serve(spark, deployment))
    return read_decision_log(spark, deployment.work_dir).select(
        *PAIR_KEY, "value", "message"
    )


def recommendations_broker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "live",
    token: str | None = "exp1",
    start_at: datetime = RELEASE_TIME,
) -> DataFrame:
    """Serve continuously from archived broker records, starting at the offsets as of ``start_at``.

    Records are ordered by time, topic, partition and offset, as when serving from Kafka. Returns
    one decision per pair, with the partition and offset of both records.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    records = read_table(spark, data_dir, "broker_records").withColumnRenamed(
        "topic", "topic_name"
    )
    replay = LogReplay(
        records.withColumn("topic", F.lit("all")), "appended_at", f"{work_dir}/topics"
    )
    list(
        replay.deliveries(
            F.col("appended_at") < timestamp_ntz_lit(start_at), at_least=1
        )
    )

    topics = {TOPIC_NAMES[topic]: topic for topic in INPUT_TOPICS}
    archive = RecordArchive(replay.path("all"), topics, batch_bytes=None)
    stream = archive.subscribe(spark, f"{work_dir}/start")
    sink = JsonFolder(f"{work_dir}/published")
    model_path = install_model(spark, data_dir, model_name, work_dir)
    replay.feed(serve_stream(stream, sink, model_path, token, work_dir))
    position_exprs = (
        f"{topic}_seq.{field} AS {topic}_{field}"
        for topic in INPUT_TOPICS
        for field in ("partition", "offset")
    )
    decisions = read_decision_log(spark, work_dir, RECORD_SEQ_TYPE)
    return decisions.selectExpr("uuid", "value", "token", "message", *position_exprs)


def recommendations_model_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    current: tuple[str, str] = ("pilot", "exp1"),
    releases: tuple[tuple[str, str], ...] = (("autumn", "exp2"), ("live", "exp2")),
    swap_at: datetime = RELEASE_TIME,
) -> DataFrame:
    """Roll out a new model and token at ``swap_at``, preserving pending messages.

    ``releases`` holds (model name, token) tuples. The job restarts with the first one that passes
    model verification. If all are rejected, it continues with the current model and token.
    """
    replay, deployment = _prepare_deployment(spark, data_dir, output_dir, *current)
    job = serve(spark, deployment)
    replay.run(job, F.col("arrived_at") < timestamp_ntz_lit(swap_at), at_least=1)
    for model_name, token in releases:
        model_path = install_model(spark, data_dir, model_name, deployment.work_dir)
        try:
            job = serve(spark, replace(deployment, model_path=model_path, token=token))
            break
        except ModelFileError as error:
            _logger.warning("model %s is refused (%s)", model_name, error)
    replay.run(job, at_least=1)
    decisions = read_decision_log(spark, deployment.work_dir)
    return decisions.select(*PAIR_KEY, "model_name", "token", "value")


def recommendations_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "live",
    token: str | None = "exp1",
) -> DataFrame:
    """Recompute all decisions in batch and overwrite the affected date partitions.

    The pairs and values match those published by ``recommendations_stream``.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    model = load_exported_model(spark, data_dir, model_name)
    messages, _ = split_log_by_validity(spark, data_dir, work_dir, *INPUT_TOPICS)
    outcomes = compute_wait_outcomes(
        messages.withColumn("segment", equal_frequency_segments(messages, "seq"))
    )
    decisions = score_pairs(get_completed_pairs(outcomes), model, token).selectExpr(
        *PAIR_KEY, "date(completed_at) AS decided_on", "margin", "value", "token"
    )
    return overwrite_partitions(decisions, f"{work_dir}/decisions", "decided_on")


def shadow_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion: str = "champion",
    challenger: str = "challenger",
    token: str | None = "exp1",
) -> DataFrame:
    """Shadow-score the input streams with a challenger, publishing only the champion's decisions.

    Returns both margins for every pair, and whether the two models disagree.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    models = load_stored_models(spark, data_dir, champion, challenger)
    replay, stream = create_log_replay(spark, data_dir, work_dir, *INPUT_TOPICS)
    sink = JsonFolder(f"{work_dir}/published")
    replay.run(
        serve_with_shadow(
            stream, models[champion], models[challenger], token, sink, work_dir
        )
    )
    return read_shadow_log(spark, work_dir)


def rescore_changed_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "champion",
) -> DataFrame:
    """Update the stored decisions in weekly batches, rescoring only customers with new messages.

    Returns each scored customer's latest decision, the number of times they were scored and the
    number of times the decision changed.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    model = load_stored_model(spark, data_dir, model_name)
    for monday, messages in iter_weekly_messages(spark, data_dir, work_dir):
        rescore_week(messages, monday, model, work_dir)
    return get_customer_decision_table(spark, work_dir).read()
