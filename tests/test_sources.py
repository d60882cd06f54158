"""Tests for CSV directories, stored tables, log replay and shared storage."""

from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    get_final_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)
from vitrine import workspace
from vitrine.plans.ingestion import validate_strict
from vitrine.plans.inputs import iter_weekly_messages
from vitrine.sources.tables import overwrite_partitions, repartition_if_small
from vitrine.sources.upsert_table import UpsertTable, merge_sum
from vitrine.streaming.replay import LogReplay

LINE_SCHEMA = "file_name string, line_no long, line_text string"


@pytest.fixture
def totals(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        schema = "key long, n long"
        merge_fn = merge_sum("key")
        yield UpsertTable(
            spark, str(tmp_path), schema, merge_fn, "key", compact_at=3, kept_batches=2
        )


def test_upserts_are_idempotent_across_compactions(spark, totals):
    assert collect_sorted_rows(totals.read()) == []
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        totals.upsert(
            spark.sql(f"VALUES (-1L, 1L), ({batch_id}L, 1L) AS t(key, n)"), batch_id
        )
    assert collect_sorted_rows(totals.read()) == [
        (-1, 5),
        *((key, 1) for key in range(5)),
    ]
    assert collect_sorted_rows(
        totals.read(before=4, keys=spark.sql("SELECT -1L AS key"))
    ) == [(-1, 4)]


def test_uncommitted_batch_is_not_visible_until_retried(spark, totals, monkeypatch):
    batch_df = spark.sql("SELECT 1L AS key, 1L AS n")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("vitrine.sources.files.publish_text", None)
        replace(totals).upsert(batch_df, 0)
    assert collect_sorted_rows(totals.read()) == []
    totals.upsert(batch_df, 0)
    assert collect_sorted_rows(totals.read()) == [(1, 1)]
    assert len(totals.unused_folders()) == 1


def test_small_batches_read_and_rewrite_only_their_bucket(spark, totals, tmp_path):
    totals.upsert(spark.range(200).selectExpr("id AS key", "1L AS n"), 0)
    single_row_df = spark.sql("SELECT 7L AS key, 1L AS n")
    files_before = set(totals.read().inputFiles())
    for batch_id in range(1, 7):
        totals.upsert(single_row_df, batch_id)
    files_after = set(totals.read().inputFiles())
    assert (len(files_before), len(files_before & files_after), len(files_after)) == (
        8,
        7,
        8,
    )
    lookup_df = totals.read(keys=single_row_df.select("key"))
    assert (collect_sorted_rows(lookup_df), set(lookup_df.inputFiles())) == (
        [(7, 7)],
        files_after - files_before,
    )
    assert collect_sorted_rows(totals.read(before=6).agg(F.sum("n"))) == [(205,)]
    assert totals.unused_folders() == []
    with pytest.raises(LookupError, match="does not keep batch 4"):
        totals.read(before=5)


def test_small_batches_across_all_buckets_do_not_rewrite_large_files(spark, totals):
    totals.upsert(spark.range(400_000).selectExpr("id AS key", "1L AS n"), 0)
    large_files = set(totals.read().inputFiles())
    for batch_id in range(1, 4):
        totals.upsert(spark.range(100).selectExpr("id AS key", "1L AS n"), batch_id)
    files_after = set(totals.read().inputFiles())
    assert large_files < files_after and len(files_after) == 2 * 8
    assert collect_sorted_rows(totals.read().groupBy("n").count()) == [
        (1, 399_900),
        (4, 100),
    ]


def test_weekly_run_reads_one_partition(spark, tiny_tables, tmp_path):
    messages_by_week = dict(iter_weekly_messages(spark, tiny_tables, str(tmp_path)))
    assert len(messages_by_week) == 4
    for week_start, messages_df in messages_by_week.items():
        assert {path.split("/")[-2] for path in messages_df.inputFiles()} == {
            f"week={week_start}"
        }


def test_rejected_load_writes_no_rows_and_preserves_previous_load(spark, tmp_path):
    def run_load(*payloads: str) -> list:
        messages = [(seq, START, payload) for seq, payload in enumerate(payloads)]
        data_dir = write_tables(
            tmp_path / f"in{len(payloads)}", history_messages=messages
        )
        report_df = validate_strict(spark, data_dir, f"{tmp_path}/out").filter(
            "topic = 'history'"
        )
        return collect_sorted_rows(report_df, "messages", "accepted", "loaded")

    assert run_load('{"uuid":1}') == [(1, True, 1)]
    # The second message is intentionally malformed.
    assert run_load('{"uuid":2}', "{") == [(2, False, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/history"), "load", "uuid"
    ) == [(1, 1)]


def test_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    initial_df = spark.sql("VALUES (1, 'old'), (2, 'old'), (2, 'old') AS t(day, text)")
    overwrite_partitions(initial_df, str(tmp_path), "day")
    actual_df = overwrite_partitions(
        spark.sql("SELECT 2 AS day, 'new' AS text"), str(tmp_path), "day"
    )
    assert collect_sorted_rows(actual_df) == [(1, "old"), (2, "new")]


def test_replay_delivers_each_row_once_and_in_order(spark, tmp_path):
    log_df = spark.range(100).selectExpr(
        "id DIV 2 AS seq", "if(id % 2 = 0, 'a', 'b') AS topic"
    )
    replay = LogReplay(log_df, "seq", str(tmp_path))
    batch_dirs = [*replay.deliveries(F.col("seq") < 10), *replay.deliveries(at_least=3)]
    assert len(batch_dirs) == 5
    assert [
        row
        for path in batch_dirs
        for row in collect_sorted_rows(spark.read.parquet(path))
    ] == collect_sorted_rows(log_df)
    assert list(replay.deliveries()) == []


@pytest.mark.parametrize("rows", [10, 11])
def test_broadcast_respects_row_limit(spark, monkeypatch, rows):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    df, keys_df = spark.range(100), spark.range(rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for joined_df in (
            df.join(workspace.broadcast_if_small(keys_df), "id"),
            workspace.prefilter_by_keys(df, keys_df).join(keys_df, "id"),
        ):
            assert ("Broadcast" in get_final_plan(joined_df)) == (rows <= 10)
            assert joined_df.count() == rows


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "file_rows, shuffled",
    [([500] * 8, False), ([4000], True), ([4000, *[10] * 7], True), ([0], True)],
)
def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, tmp_path, file_rows, shuffled
):
    input_dir = tmp_path / "100% of the log"
    input_dir.mkdir()
    for file_index, row_count in enumerate(file_rows):
        seqs = pa.array(
            [seq // 2 if seq % 10 else None for seq in range(row_count)], pa.int64()
        )
        pq.write_table(pa.table({"seq": seqs}), input_dir / f"{file_index}.parquet")
    scan_df = spark.read.schema("seq bigint").parquet(str(input_dir))
    actual_df = repartition_if_small(scan_df, "seq")
    assert (not actual_df.sameSemantics(scan_df)) == shuffled
    assert Counter(actual_df.collect()) == Counter(scan_df.collect())
