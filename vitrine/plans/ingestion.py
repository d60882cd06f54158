"""Jobs that ingest and validate the message topics and the training files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.messages import (
    InvalidMessageError,
    message_schema,
    require_valid,
    with_product_totals,
)
from vitrine.operators.training_files import (
    check_lines,
    invalid_lines,
    superseded_lines,
)
from vitrine.plans.inputs import (
    split_log_by_validity,
    read_parsed_log,
    create_log_replay,
    unpack_csv_files,
)
from vitrine.schemas import (
    CSV_HEADERS,
    DEMOGRAPHIC,
    FEATURE_FOLDERS,
    HISTORY,
    INPUT_TOPICS,
    LABEL_FOLDERS,
    PREDICTION,
)
from vitrine.sources import files
from vitrine.sources.tables import (
    read_batches,
    read_saved_table,
    read_table,
    save_table,
    repartition_if_small,
)
from vitrine.streaming.intake import archive_messages
from vitrine.training.from_files import load_folders
from vitrine.workspace import cached, resolve_output_dir


def _archive_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None, *topics: str
) -> DataFrame:
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_log_replay(spark, data_dir, work_dir, *topics)
    replay.run(archive_messages(stream_df, topics, work_dir))
    return read_batches(spark, f"{work_dir}/messages", message_schema(*topics))


def read_demographics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the demographic topic into a table of typed records, quarantining invalid messages.

    Returns one row per valid message. Duplicates and out-of-range ages are kept unchanged.
    """
    messages_df = _archive_topics(spark, data_dir, output_dir, DEMOGRAPHIC)
    return messages_df.select("seq", "uuid", "age", "man", "woman")


def read_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the history topic into a typed table, and explode each message's counts by category.

    A message without products yields one row with a null category.
    """
    messages_df = _archive_topics(spark, data_dir, output_dir, HISTORY)
    exploded_counts = F.explode_outer("products").alias("category", "purchase_count")
    return messages_df.select("seq", "uuid", exploded_counts)


def tag_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both input topics into one typed archive, tagging each record with its topic.

    Returns one row per valid message, unpaired. The other topic's columns are null.
    """
    messages_df = _archive_topics(
        spark, data_dir, output_dir, *INPUT_TOPICS
    ).selectExpr(
        "topic",
        "seq",
        "date(arrived_at) AS arrived_on",
        "uuid",
        "age",
        "man",
        "woman",
        "products",
    )
    return with_product_totals(messages_df)


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all three topics into a typed table and a quarantine table, and return the latter.

    Reports the first reason that applies: 'empty', 'malformed', 'bad_key' or 'bad_field'.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    _, quarantine_df = split_log_by_validity(
        spark, data_dir, work_dir, *INPUT_TOPICS, PREDICTION
    )
    return quarantine_df


def validate_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each input topic only if all its messages are valid, or report the first invalid one.

    Returns one row per topic. Each load is written to its own table, TOPIC/load=N. Validation runs
    before the write, so a rejected topic produces no output and previous loads are unaffected.
    """
    work_dir = resolve_output_dir(spark, output_dir)

    def load_topic(topic: str) -> DataFrame:
        existing_loads = files.list_names(spark, f"{work_dir}/{topic}")
        load_number = 1 + max(
            (int(name.removeprefix("load=")) for name in existing_loads), default=0
        )
        target_path = f"{work_dir}/{topic}/load={load_number}"
        failure = None
        try:
            save_table(
                require_valid(read_parsed_log(spark, data_dir, topic)), target_path
            )
        except InvalidMessageError as error:
            failure = error
        return read_saved_table(spark, target_path, message_schema(topic)).agg(
            F.lit(topic).alias("topic"),
            (F.lit(failure.messages).cast("bigint") if failure else F.count("*")).alias(
                "messages"
            ),
            F.lit(failure.invalid if failure else 0).cast("bigint").alias("invalid"),
            F.lit(failure.seq if failure else None)
            .cast("bigint")
            .alias("first_invalid_seq"),
            F.lit(failure is None).alias("accepted"),
            F.count("*").alias("loaded"),
        )

    return reduce(DataFrame.unionByName, map(load_topic, INPUT_TOPICS))


def read_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feature CSV files into a typed table with one row per split and customer.

    Keeps each customer's last valid line, without merging in values from earlier lines. Invalid
    lines are quarantined.
    """
    csv_dir = unpack_csv_files(spark, data_dir, *FEATURE_FOLDERS.values())
    table_path = f"{resolve_output_dir(spark, output_dir)}/features"
    return load_folders(spark, csv_dir, FEATURE_FOLDERS, table_path)


def read_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the label CSV files into a typed table with one row per split and customer.

    Keeps each customer's last valid line even if its label is empty. Invalid lines are quarantined.
    """
    csv_dir = unpack_csv_files(spark, data_dir, *LABEL_FOLDERS.values())
    return load_folders(
        spark, csv_dir, LABEL_FOLDERS, f"{resolve_output_dir(spark, output_dir)}/labels"
    )


def validate_training_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each line of the training files that is invalid or superseded, with the reason.

    Reports the first reason that applies: 'cell_count', 'bad_key', 'bad_cell' or 'superseded'.
    """
    lines_df = repartition_if_small(
        read_table(spark, data_dir, "csv_lines"), "line_no"
    ).selectExpr("*", "substring_index(file_name, '/', 1) AS folder")

    def validate_folders(folders: dict[str, str]) -> DataFrame:
        folder_lines_df = lines_df.filter(F.col("folder").isin(*folders.values()))
        return check_lines(folder_lines_df, CSV_HEADERS[folders["train"]]).drop("cells")

    combined_df = validate_folders(FEATURE_FOLDERS).unionByName(
        validate_folders(LABEL_FOLDERS)
    )
    with cached(combined_df) as checked_df:
        quarantine_df = invalid_lines(checked_df).unionByName(
            superseded_lines(checked_df, "folder")
        )
        return save_table(
            quarantine_df, f"{resolve_output_dir(spark, output_dir)}/quarantine"
        )
