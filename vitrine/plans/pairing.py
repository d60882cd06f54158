"""Jobs that pair each customer's demographic and history messages and report pairing metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.clock import week_start
from vitrine.operators import pairing
from vitrine.operators.messages import with_product_totals
from vitrine.operators.profiles import filter_complete_profiles, get_latest_profiles
from vitrine.operators.skew import equal_frequency_segments
from vitrine.plans.inputs import (
    load_pairs,
    load_wait_outcomes,
    iter_weekly_messages,
    create_log_replay,
    read_valid_messages,
)
from vitrine.schemas import INPUT_TOPICS
from vitrine.sources.tables import append_batch, read_batches, read_log
from vitrine.streaming.customers import maintain_profiles, get_profile_table
from vitrine.streaming.pairing import (
    WAIT_OUTCOME_SCHEMA,
    foreach_paired_batch,
    pair_increment,
    pair_with_expiry,
    get_pending_table,
)
from vitrine.workspace import resolve_output_dir, materialize

_STORED_PAIR_SCHEMA = (
    "demographic_seq bigint, history_seq bigint, uuid bigint, age int, man int, woman int,"
    " products map<string, int>, opened_at timestamp_ntz, completed_at timestamp_ntz"
)


def pair_streams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair the two input streams by customer and append completed pairs to a table.

    Returns one row per pair, with its demographics and product totals.
    """
    work_dir = resolve_output_dir(spark, output_dir)

    def write_batch(pairs: DataFrame, batch_id: int) -> None:
        append_batch(pairs, f"{work_dir}/pairs", batch_id)

    replay, stream = create_log_replay(spark, data_dir, work_dir, *INPUT_TOPICS)
    replay.run(foreach_paired_batch(stream, work_dir, write_batch))
    stored_pairs = read_batches(spark, f"{work_dir}/pairs", _STORED_PAIR_SCHEMA)
    return with_product_totals(stored_pairs.drop("opened_at", "completed_at"))


def pair_streams_expiring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_wait: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Pair the input streams with bounded state and return the paired and expired outcomes.

    A message expires once any customer's valid message arrives more than ``max_wait`` after it.
    Messages that were replaced or are still pending are omitted.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream = create_log_replay(spark, data_dir, work_dir, *INPUT_TOPICS)
    replay.run(pair_with_expiry(stream, work_dir, max_wait))
    return read_batches(spark, f"{work_dir}/outcomes", WAIT_OUTCOME_SCHEMA)


def pair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming pairing in batch, with per-customer pair numbers and wait times.

    Returns one row per pair. ``completed_by`` is the topic whose message arrived second.
    """
    wait_columns = ["completed_by", "wait_ms"]
    pairs = load_pairs(spark, data_dir).select(*pairing.PAIR_KEY, *wait_columns)
    return pairing.with_pair_number(materialize(pairs)).select(
        *pairing.PAIR_KEY, "pair_no", *wait_columns
    )


def pair_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair the logs in weekly batch runs, persisting pending messages in a table between runs.

    Returns one row per pair, with its completion week and whether it was opened in an earlier
    week.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    pending_table = get_pending_table(spark, work_dir)
    for monday, messages in iter_weekly_messages(spark, data_dir, work_dir):
        if pending_table.has_passed(batch_id := monday.toordinal()):
            continue
        outcomes = pair_increment(
            messages, equal_frequency_segments(messages, "seq"), pending_table, batch_id
        )
        append_batch(
            pairing.get_completed_pairs(outcomes), f"{work_dir}/pairs", batch_id
        )
    return read_batches(spark, f"{work_dir}/pairs", _STORED_PAIR_SCHEMA).select(
        *pairing.PAIR_KEY,
        week_start("completed_at").alias("week_start"),
        (week_start("opened_at") < week_start("completed_at")).alias("carried"),
    )


def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that are still waiting to be paired at the end of the logs.

    Returns at most one row per customer, with the number of messages replaced since their last
    pair.
    """
    pending = pairing.get_pending_messages(load_wait_outcomes(spark, data_dir))
    with_payload = pending.join(
        read_log(spark, data_dir, *INPUT_TOPICS), ["topic", "seq"]
    )
    return with_payload.select("uuid", "topic", "seq", "payload", "replaced")


def pairing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all input messages by topic and day, and report the pending backlog.

    Each day's messages are broken down by final status: invalid, paired, replaced or pending. The
    backlog is the number of messages pending at the end of that day.
    """
    log = read_log(spark, data_dir, *INPUT_TOPICS)
    return pairing.compute_daily_message_counts(
        log, load_wait_outcomes(spark, data_dir)
    )


def pairing_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the pairing wait time, to assess latency and choose a timeout.

    Returns one row per topic that completed a pair. Count and maximum are exact.
    """
    return pairing.compute_wait_quantiles(load_pairs(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str, share: float = 0.002) -> DataFrame:
    """Find each topic's hot keys, such as shared accounts that mix different visitors' messages.

    Returns one row per topic and key with at least ``share`` of that topic's valid messages.
    """
    return pairing.find_heavy_hitters(
        read_valid_messages(spark, data_dir, *INPUT_TOPICS), share
    )


def join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's latest demographics to their latest history.

    Unlike pairing, the join does not consume messages. Returns one row per customer with both
    message types.
    """
    profiles = get_latest_profiles(read_valid_messages(spark, data_dir, *INPUT_TOPICS))
    complete_profiles = filter_complete_profiles(profiles).select(
        "uuid", "demographic_seq", "history_seq", "age", "man", "woman", "products"
    )
    return with_product_totals(complete_profiles)


def profile_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert both input streams into the customer profile table.

    Returns one row per customer. A topic's columns come from its latest message, or are null if
    there is none.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream = create_log_replay(spark, data_dir, work_dir, *INPUT_TOPICS)
    replay.run(maintain_profiles(stream, work_dir))
    return with_product_totals(get_profile_table(spark, work_dir).read())
