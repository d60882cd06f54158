"""The serving job: pair the two input topics, score each pair and publish the decision."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import PairFeatures
from vitrine.models.scoring import margin
from vitrine.models.store import load_model_file
from vitrine.operators.decisions import score_pairs
from vitrine.operators.pairing import PAIR_KEY
from vitrine.schemas import DEMOGRAPHIC, HISTORY
from vitrine.sources.tables import append_batch, read_batches
from vitrine.sources.topics import Sink, Source
from vitrine.streaming.intake import subscribe
from vitrine.streaming.pairing import foreach_paired_batch


@dataclass(frozen=True)
class DeploymentConfig:
    """Configuration for the serving job. The model and token may change between restarts.

    ``work_dir`` holds the checkpoint, the quarantine table and the decision log.
    """

    demographics: Source
    histories: Source
    sink: Sink
    model_path: str
    token: str | None
    work_dir: str
    on_absent: str = "missing"
    strict: bool = False


def serve_stream(
    stream: DataFrame,
    sink: Sink,
    model_path: str,
    token: str | None,
    work_dir: str,
    on_absent: str = "missing",
    strict: bool = False,
) -> DataStreamWriter:
    """Serve a raw stream of both topics, raising immediately if the model fails its self-check.

    Each batch is logged exactly once and then published from the log at least once.
    """
    model = load_model_file(stream.sparkSession, model_path)
    model_name = model_path.rpartition("/")[2].removesuffix(".pmml")

    def score_and_publish(pairs: DataFrame, batch_id: int) -> None:
        decisions = score_pairs(pairs, model, token, on_absent).select(
            *PAIR_KEY,
            "opened_at",
            "completed_at",
            F.lit(model_name).alias("model_name"),
            "token",
            "value",
            "message",
        )
        sink.publish(append_batch(decisions, f"{work_dir}/decisions", batch_id))

    return foreach_paired_batch(stream, work_dir, score_and_publish, strict)


def serve(spark: SparkSession, config: DeploymentConfig) -> DataStreamWriter:
    """Build the serving job by applying ``serve_stream`` to a deployment's two input topics."""
    sources = {DEMOGRAPHIC: config.demographics, HISTORY: config.histories}
    return serve_stream(
        subscribe(spark, sources, config.work_dir),
        config.sink,
        config.model_path,
        config.token,
        config.work_dir,
        config.on_absent,
        config.strict,
    )


def _pair_schema(seq_type: str = "bigint") -> str:
    return f"demographic_seq {seq_type}, history_seq {seq_type}, uuid bigint"


def read_decision_log(
    spark: SparkSession, work_dir: str, seq_type: str = "bigint"
) -> DataFrame:
    """Read all decisions logged in ``work_dir``. For a broker, ``seq_type`` is RECORD_SEQ_TYPE."""
    schema = (
        f"{_pair_schema(seq_type)}, opened_at timestamp_ntz, completed_at timestamp_ntz,"
        " model_name string, token string, value int, message string, batch bigint"
    )
    return read_batches(spark, f"{work_dir}/decisions", schema)


def serve_with_shadow(
    stream: DataFrame,
    champion: TreeEnsemble,
    challenger: TreeEnsemble,
    token: str | None,
    sink: Sink,
    work_dir: str,
) -> DataStreamWriter:
    """Publish the champion's decisions and log the challenger's shadow scores alongside them."""

    def score_and_publish(pairs: DataFrame, batch_id: int) -> None:
        shadow_scored_df = pairs.withColumn(
            "challenger_margin", margin(challenger, PairFeatures())
        )
        decisions = score_pairs(shadow_scored_df, champion, token).selectExpr(
            *PAIR_KEY,
            "margin AS champion_margin",
            "challenger_margin",
            "value",
            "(margin > 0) != (challenger_margin > 0) AS differs",
            "message",
        )
        sink.publish(append_batch(decisions, f"{work_dir}/shadow", batch_id))

    return foreach_paired_batch(stream, work_dir, score_and_publish)


def read_shadow_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read both models' margins for all pairs scored by ``serve_with_shadow``."""
    schema = (
        f"{_pair_schema()}, champion_margin double, challenger_margin double,"
        " value int, differs boolean"
    )
    return read_batches(spark, f"{work_dir}/shadow", schema)
