"""Jobs that run the corpus operators on a directory of tables, without sampling or truncation.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). When an
operator's output is as large as its input, the job reports digests for comparing runs instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, neighbours, quality, sharding, warc_reader, warc_writer
from vitrine.llm.decontamination import find_contamination
from vitrine.llm.jaccard_join import cluster_near_duplicates
from vitrine.llm.substring_dedup import remove_duplicate_substrings, tokenize
from vitrine.llm.token_counts import count_tokens, load_word_pieces
from vitrine.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from vitrine.workspace import resolve_output_dir

WORD_PIECE_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 8
QUERY_ID_MODULUS = 50
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _list_digest(items: Column, separator: str) -> Column:
    return F.sha2(F.array_join(items, separator), 256)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a classifier on ``labels.quality``, holding out a quarter of the ids for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality(_read_texts(spark, data_dir), labels)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = load_word_pieces(
        resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), vocabulary).drop("text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then summarize each page's record from the archives alone.

    A revisit record reports the size and digest of the response it ``refers_to``.
    """
    pages = read_table(spark, data_dir, "pages")
    packages = warc_writer.write_packages(
        pages, f"{resolve_output_dir(spark, output_dir)}/packages"
    )
    records = warc_reader.read_records(warc_reader.locate_records(packages))
    payload_bytes = F.octet_length("payload").cast("long")
    record_metadata = records.withColumn("payload_bytes", payload_bytes).drop(
        "payload", "url", "date"
    )
    resolved = warc_reader.resolve_revisits(
        record_metadata, "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and summarize the matching benchmark items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(item_ids, ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the ids and text."""
    tokenizer = bpe.load_tokenizer(
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    )
    return bpe.round_trip(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>"), ",").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate words removed per document and a digest of the remainder."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        _list_digest(tokenize(F.col("text")), " ").alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and ``held_out`` flag."""
    scored = quality.score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a prediction learned from them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, link count and first exact duplicate."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def shard_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard, balanced by bytes, and a position (``slot``) within it.

    Rerunning with the same ``output_dir`` updates the stored shard map instead of rebuilding it.
    ``grown_shard`` is null because a record's assignment after adding a shard depends on that update.
    """
    shard_map_dir = f"{resolve_output_dir(spark, output_dir)}/shard_maps"
    records = sharding.shard_corpus(
        _read_texts(spark, data_dir), NUM_SHARDS, shard_map_dir
    ).select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.assign_positions(records, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries, k=5
    )
