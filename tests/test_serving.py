"""Tests that the serving job publishes every pair across restarts, failures and model updates."""

import json
from dataclasses import dataclass, field, replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    HUGE_KEY,
    START,
    make_raw_log_df,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)
from vitrine import cli
from vitrine.models.ensemble import Input, Node, TreeEnsemble
from vitrine.models.pmml import (
    ModelDocument,
    ModelFileError,
    VerificationSample,
    serialize_pmml,
)
from vitrine.plans.catalog import JOBS
from vitrine.schemas import DEMOGRAPHIC, HISTORY, INPUT_TOPICS
from vitrine.sources.topics import KafkaTopic, LogFolder
from vitrine.streaming.replay import run_until_caught_up
from vitrine.streaming.serving import DeploymentConfig, read_decision_log, serve


@dataclass
class FlakySink:
    """Test sink that records published messages and optionally raises an error afterwards."""

    received: list[dict] = field(default_factory=list)
    failing: bool = False

    def publish(self, messages_df: DataFrame) -> None:
        self.received += [
            json.loads(text) for (text,) in collect_sorted_rows(messages_df, "message")
        ]
        if self.failing:
            raise OSError("no acknowledgement")


class ServingHarness:
    """Harness with two file-based input topics and models that predict 1 for buyers of a given category."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.seq = 0
        for topic in INPUT_TOPICS:
            (base_dir / topic).mkdir()
        sources = (LogFolder(str(base_dir / topic)) for topic in INPUT_TOPICS)
        work_dir = str(base_dir / "work")
        self.deployment = DeploymentConfig(
            *sources, FlakySink(), self.model("cat1"), "one", work_dir
        )

    def model(self, category: str, expected: int = 1) -> str:
        leaves = (Node(0, 1, leaf=-1.0), Node(0, 2, leaf=1.0))
        nodes = (Node(0, 0, category, "<", 1.0, 1, 2, 1), *leaves)
        model = TreeEnsemble(0.0, (Input(category),), nodes)
        path = self.folder / f"{category}-{expected}.pmml"
        path.write_text(
            serialize_pmml(
                ModelDocument(model, [VerificationSample({category: 1}, expected)])
            )
        )
        return str(path)

    def send(self, topic: str, *payloads: dict | str) -> None:
        log_df = make_raw_log_df(
            self.spark, [(topic, *item) for item in enumerate(payloads, self.seq)]
        )
        log_df.drop("topic").coalesce(1).write.parquet(
            str(self.folder / topic), mode="append"
        )
        self.seq += len(payloads)

    def visit(self, *uuids: int) -> None:
        self.send(
            DEMOGRAPHIC,
            *({"uuid": uuid, "age": 30, "man": 0, "woman": 1} for uuid in uuids),
        )

    def run(self, **changes) -> list[tuple]:
        """Run the job until all available input is processed and return the published messages."""
        sink = FlakySink()
        run_until_caught_up(
            serve(self.spark, replace(self.deployment, **{"sink": sink, **changes}))
        )
        return [tuple(message.values()) for message in sink.received]


@pytest.fixture
def shop(spark, tmp_path):
    return ServingHarness(spark, tmp_path)


def test_pending_message_retains_all_products_after_model_update(shop):
    shop.send(HISTORY, {"uuid": 1}, {"uuid": HUGE_KEY, "products": {"cat2": 3}})
    shop.visit(1)
    assert shop.run() == [(1, 0, "one")]
    shop.visit(1, HUGE_KEY)
    with pytest.raises(ModelFileError, match="mismatch"):
        shop.run(model_path=shop.model("cat2", expected=0))
    assert shop.run(model_path=shop.model("cat2"), token="two") == [
        (HUGE_KEY, 1, "two")
    ]
    assert shop.run() == []


def test_failed_batch_is_republished_but_logged_once(spark, shop):
    shop.visit(1, 2)
    shop.run()
    shop.send(HISTORY, {"uuid": 1, "products": {"cat1": 1}})
    sink = FlakySink(failing=True)
    with pytest.raises(StreamingQueryException, match="no acknowledgement"):
        shop.run(sink=sink)
    assert len(sink.received) == 1
    assert shop.run() == [(1, 1, "one")]
    assert read_decision_log(spark, shop.deployment.work_dir).count() == 1


def test_from_latest_start_position_persists_across_restarts(shop):
    latest_sources = {
        "demographics": replace(shop.deployment.demographics, from_latest=True),
        "histories": replace(shop.deployment.histories, from_latest=True),
    }
    shop.visit(1)
    assert shop.run(**latest_sources) == []
    shop.visit(2)
    shop.send(HISTORY, {"uuid": 1}, {"uuid": 2})
    assert shop.run(**latest_sources) == [(2, 0, "one")]


def test_strict_mode_fails_on_invalid_message(shop):
    shop.send(HISTORY, {"uuid": "made up and no number"})
    with pytest.raises(StreamingQueryException, match="history message 0 is invalid"):
        shop.run(strict=True)


def test_backlog_is_processed_in_bounded_batches(spark, shop):
    shop.visit(1, 2, 3)
    for uuid in (1, 2, 3):
        shop.send(HISTORY, {"uuid": uuid})
    shop.run(histories=replace(shop.deployment.histories, batch_bytes=1))
    decisions_df = read_decision_log(spark, shop.deployment.work_dir)
    assert collect_sorted_rows(decisions_df, "batch", "uuid") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_kafka_topic_passes_options_and_preserves_record_order(spark, monkeypatch):
    records_df = spark.sql("""SELECT binary(text) AS value, partition, offset,
            TIMESTAMP '2025-03-03 00:00:00Z' + make_dt_interval(0, 0, 0, delay) AS timestamp
        FROM VALUES ('d', 0, 4097L, 0.001), ('c', 256, 4095L, 0), ('茶', 0, 4096L, 0),
            (NULL, 0, 4095L, 0) AS t(text, partition, offset, delay)""")
    calls = []
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _, **kwargs: calls.append(kwargs) or records_df
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, *args, **kwargs: calls.append((args, kwargs))
    )
    # Dummy broker address.
    client_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "shop",
    }
    topic = KafkaTopic(
        "broker.invalid:9092", "visits", "readers", {"kafka.client.id": "shop"}
    )
    messages = collect_sorted_rows(
        topic.subscribe(spark, DEMOGRAPHIC, ""), "seq", "arrived_at", "payload"
    )
    assert [payload for *_, payload in messages] == [None, "茶", "c", "d"]
    assert len({seq for seq, *_ in messages}) == 4 and messages[0][1] == START

    topic.publish(records_df.selectExpr("'{}' AS message"))
    assert calls[0].pop("maxOffsetsPerTrigger") > 0
    read_options = {
        "format": "kafka",
        "subscribe": "visits",
        "startingOffsets": "latest",
    }
    assert calls[0] == client_options | read_options | {"kafka.group.id": "readers"}
    assert calls[1] == ((None, "kafka", "append"), client_options | {"topic": "visits"})


def test_archived_records_are_served_from_the_latest_offsets(
    spark, tiny_tables, tmp_path
):
    def make_record(
        topic: str, partition: int, offset: int, day: int, uuid: int
    ) -> tuple:
        payload = json.dumps({"uuid": uuid, "age": 30, "man": 0, "woman": 1})
        return f"topic_{topic}", partition, offset, START + timedelta(days=day), payload

    records = [
        *[
            make_record("demographic", 0, 4000, 0, 1),
            make_record("historic", 0, 2**40, 1, 1),
        ],
        *[
            make_record("demographic", 0, 4095, 1, 2),
            make_record("demographic", 0, 4096, 1, 2),
        ],
        *[
            make_record("demographic", 256, 7, 2, 3),
            make_record("demographic", 0, 4097, 2, 3),
        ],
        *[make_record("historic", 1, 0, 2, 3), make_record("other", 0, 0, 3, 2)],
        *[
            make_record("historic", 1, 1, 4, 2),
            make_record("demographic", 0, 4098, 5, 1),
        ],
    ]
    model_files = read_table_rows(tiny_tables, "model_files")
    data_dir = write_tables(tmp_path, broker_records=records, model_files=model_files)
    start_at = START + timedelta(days=1)
    output_dir = f"{tmp_path}/out"
    served_df = JOBS["recommendations_broker"](
        spark, data_dir, output_dir, "pilot", start_at=start_at
    )
    partition_offsets = collect_sorted_rows(served_df.drop("value", "token", "message"))
    assert partition_offsets == [
        (1, 0, 4098, 0, 2**40),
        (2, 0, 4096, 1, 1),
        (3, 256, 7, 1, 0),
    ]
    assert collect_sorted_rows(
        spark.read.text(f"{output_dir}/published")
    ) == collect_sorted_rows(served_df, "message")


def test_serving_reads_config_from_environment(monkeypatch):
    # Dummy broker address and token.
    env_vars = {
        "BROKERS": "broker.invalid:9092",
        "PMML_PATH": "m",
        "TOKEN": "t",
        "OUT_TOPIC": "o",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)
    options = cli.build_parser().parse_args(
        "serve work --histories h --histories-group g".split()
    )
    topic_args = [("topic_demographic",), ("h", "g"), ("o",)]
    topics = (KafkaTopic(env_vars["BROKERS"], *args) for args in topic_args)
    assert cli.build_deployment(options) == DeploymentConfig(*topics, "m", "t", "work")


def test_cli_serves_file_based_topics(spark, shop, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    shop.visit(4)
    shop.send(HISTORY, {"uuid": 4, "products": {"cat1": 2}})
    topic_dirs = {"demographics": DEMOGRAPHIC, "histories": HISTORY, "decisions": "out"}
    topic_args = [
        f"--{option}={tmp_path / name}" for option, name in topic_dirs.items()
    ]
    cli.main(
        [
            "serve",
            str(tmp_path / "work"),
            *topic_args,
            f"--model={shop.model('cat1')}",
            "--once",
        ]
    )
    published = collect_sorted_rows(spark.read.text(str(tmp_path / "out")))
    assert published == [('{"uuid":4,"value":1,"token":null}',)]


def test_cli_lists_and_runs_jobs(spark, tiny_tables, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    cli.main(
        [
            "run",
            "classification_report",
            tiny_tables,
            str(tmp_path),
            "--model",
            "legacy",
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(
        report_df.select("model_name", "n_trees").distinct()
    ) == [("legacy", 10)]
    with pytest.raises(SystemExit, match="takes no token"):
        cli.main(["run", "category_counts", tiny_tables, str(tmp_path), "--token", "t"])
