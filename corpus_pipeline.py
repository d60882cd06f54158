"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, jobs
from vitrine.llm.columns import unique_column_name
from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.jaccard_join import drop_near_duplicates
from vitrine.llm.quality import drop_low_quality
from vitrine.llm.substring_dedup import remove_duplicate_substrings
from vitrine.sources.tables import save_table
from vitrine.workspace import resolve_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the stored labels and drop low-quality, null and wordless texts."""
    return drop_low_quality(docs, jobs.train_quality_model(spark, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest doc_id in each cluster.

    Repeated rows collapse to one. Null and wordless texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, and update ``n_chars``.

    Documents with all their words removed are dropped. Documents with nothing removed, including
    those that had no words, are unchanged.
    """
    report_col = unique_column_name(docs, "repeats")
    deduped_df = remove_duplicate_substrings(docs, report_col=report_col)
    report = F.col(report_col)
    is_unchanged = report["n_removed"] == 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(
        is_unchanged | (report["n_removed"] < report["n_words"])
    ).drop(report_col)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, BPE ``token_ids`` and ``n_tokens``. Null and empty texts yield no tokens."""
    tokenizer = bpe.load_tokenizer(jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return bpe.encode(docs, tokenizer).select("doc_id", "token_ids", n_tokens)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_first_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet under the stage name."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
