"""Shared helpers that load and prepare job inputs."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.clock import week_start
from vitrine.models.ensemble import TreeEnsemble, load_models
from vitrine.models.store import get_document_text, parse_verified_model
from vitrine.operators.examples import build_feature_vectors, join_labels, with_folds
from vitrine.operators.messages import (
    filter_valid_messages,
    parse_messages,
    filter_invalid_messages,
    drop_valid_payloads,
)
from vitrine.operators.pairing import get_completed_pairs, compute_wait_outcomes
from vitrine.operators.participants import find_participants, compute_total_spend
from vitrine.operators.skew import equal_frequency_segments
from vitrine.schemas import CSV_HEADERS, INPUT_TOPICS
from vitrine.sources import files
from vitrine.sources.csv_files import unpack_folders
from vitrine.sources.tables import (
    read_log,
    read_saved_table,
    read_table,
    repartition_if_small,
)
from vitrine.sources.topics import JsonFolder
from vitrine.streaming.intake import subscribe
from vitrine.streaming.replay import LogReplay
from vitrine.streaming.serving import DeploymentConfig
from vitrine.workspace import resolve_output_dir, materialize


def read_parsed_log(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read and parse all stored messages for the given topics."""
    return parse_messages(
        repartition_if_small(read_log(spark, data_dir, *topics), "seq"), *topics
    )


def read_valid_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read the valid stored messages for the given topics."""
    return filter_valid_messages(read_parsed_log(spark, data_dir, *topics))


def split_log_by_validity(
    spark: SparkSession, data_dir: str, work_dir: str, *topics: str
) -> tuple[DataFrame, DataFrame]:
    """Write the given topics' valid and invalid messages to separate tables, and return both.

    The tables are two partitions of a single write, so the log is parsed once and never cached.
    """
    parsed_df = drop_valid_payloads(read_parsed_log(spark, data_dir, *topics))
    path = f"{work_dir}/log"
    _write_by_validity(parsed_df, path)
    return (
        filter_valid_messages(
            read_saved_table(spark, f"{path}/table=messages", parsed_df.schema)
        ),
        filter_invalid_messages(
            read_saved_table(spark, f"{path}/table=quarantine", parsed_df.schema)
        ),
    )


def _write_by_validity(parsed_df: DataFrame, path: str, *partition_cols: str) -> None:
    tagged_df = parsed_df.withColumn(
        "table", F.expr("if(reason IS NULL, 'messages', 'quarantine')")
    )
    tagged_df.write.mode("overwrite").partitionBy("table", *partition_cols).parquet(
        path
    )


def load_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairing outcome of every input message that had to wait for a match."""
    log_df = read_log(spark, data_dir, *INPUT_TOPICS)
    messages_df = filter_valid_messages(
        parse_messages(repartition_if_small(log_df, "seq"), *INPUT_TOPICS)
    )
    return compute_wait_outcomes(
        messages_df.withColumn("segment", equal_frequency_segments(log_df, "seq"))
    )


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all completed message pairs in the input logs."""
    return get_completed_pairs(load_wait_outcomes(spark, data_dir))


def iter_weekly_messages(
    spark: SparkSession, data_dir: str, work_dir: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each calendar week's start date (Monday) and valid input messages, oldest week first.

    The log is written partitioned by week, so each weekly run reads only its own partition.
    """
    parsed_df = drop_valid_payloads(read_parsed_log(spark, data_dir, *INPUT_TOPICS))
    _write_by_validity(
        parsed_df.withColumn("week", week_start("arrived_at")),
        f"{work_dir}/log",
        "week",
    )
    messages_path = f"{work_dir}/log/table=messages"
    for partition_name in files.list_names(spark, messages_path):
        start_date = date.fromisoformat(partition_name.removeprefix("week="))
        yield start_date, filter_valid_messages(
            read_saved_table(
                spark, f"{messages_path}/{partition_name}", parsed_df.schema
            )
        )


def create_log_replay(
    spark: SparkSession, data_dir: str, work_dir: str, *topics: str
) -> tuple[LogReplay, DataFrame]:
    """Return a replay of the given topics' logs in seq order, and the raw stream that it feeds."""
    replay = LogReplay(read_log(spark, data_dir, *topics), "seq", f"{work_dir}/topics")
    sources = {topic: replay.source(topic) for topic in topics}
    return replay, subscribe(spark, sources, work_dir)


def create_purchase_replay(
    spark: SparkSession, data_dir: str, work_dir: str
) -> tuple[LogReplay, DataFrame]:
    """Return a replay of the purchase records in load order, and the stream that it feeds."""
    log_df = read_table(spark, data_dir, "purchases").withColumn(
        "topic", F.lit("purchases")
    )
    replay = LogReplay(log_df, "loaded_at", f"{work_dir}/topics")
    return replay, replay.stream("purchases")


def create_deployment_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    model_path: str,
    token: str | None,
    from_latest: bool = False,
) -> tuple[LogReplay, DeploymentConfig]:
    """Return a replay of both input logs, and the config for a serving job that consumes it."""
    replay = LogReplay(
        read_log(spark, data_dir, *INPUT_TOPICS), "seq", f"{work_dir}/topics"
    )
    sources = (replay.source(topic, from_latest) for topic in INPUT_TOPICS)
    sink = JsonFolder(f"{work_dir}/published")
    return replay, DeploymentConfig(*sources, sink, model_path, token, work_dir)


def unpack_csv_files(spark: SparkSession, data_dir: str, *folders: str) -> str:
    """Extract folders from ``csv_lines`` to files in shared storage, and return the root path."""
    csv_dir = resolve_output_dir(spark)
    headers = {folder: CSV_HEADERS[folder] for folder in folders}
    unpack_folders(read_table(spark, data_dir, "csv_lines"), csv_dir, headers)
    return csv_dir


def load_customer_vectors(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Load one feature vector per customer, optionally filtered to one split."""
    features_df = read_table(spark, data_dir, "session_features")
    return build_feature_vectors(
        features_df.filter(F.col("split") == split) if split else features_df
    )


def examples(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Load the labelled examples, optionally filtered to one split."""
    labels_df = read_table(spark, data_dir, "session_labels")
    return join_labels(load_customer_vectors(spark, data_dir, split), labels_df)


def load_examples_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training examples with their cross-validation ``fold``."""
    segment = equal_frequency_segments(
        read_table(spark, data_dir, "session_labels"), "idx"
    )
    return with_folds(examples(spark, data_dir, "train"), segment)


def load_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the participants of all experiments, materialized to avoid recomputation."""
    experiments_df = read_table(spark, data_dir, "experiments")
    return materialize(
        find_participants(experiments_df, read_table(spark, data_dir, "enrolments"))
    )


def load_participant_outcomes(
    spark: SparkSession, data_dir: str, prior: bool = False
) -> DataFrame:
    """Load the participants of all experiments with their total spend."""
    purchases_df = read_table(spark, data_dir, "purchases")
    return compute_total_spend(load_participants(spark, data_dir), purchases_df, prior)


def load_stored_models(
    spark: SparkSession, data_dir: str, *model_names: str
) -> dict[str, TreeEnsemble]:
    """Load the named models from the ``tree_models`` table, or all models if none are named."""
    return load_models(read_table(spark, data_dir, "tree_models"), *model_names)


def load_stored_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> TreeEnsemble:
    """Load one model from the ``tree_models`` table."""
    return load_stored_models(spark, data_dir, model_name)[model_name]


def load_exported_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> TreeEnsemble:
    """Load and verify one model from the ``model_files`` table."""
    return parse_verified_model(
        get_document_text(read_table(spark, data_dir, "model_files"), model_name)
    )


def install_model(
    spark: SparkSession, data_dir: str, model_name: str, work_dir: str
) -> str:
    """Write a PMML document from ``model_files`` to a file for serving, and return its path."""
    path = f"{work_dir}/models/{model_name}.pmml"
    files.write_text(
        spark,
        path,
        get_document_text(read_table(spark, data_dir, "model_files"), model_name),
    )
    return path
