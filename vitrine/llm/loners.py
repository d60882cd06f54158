"""Reduce bucket skew by removing texts that land in hot buckets only because of boilerplate.

Texts that share a long passage collide in many bands without being near duplicates, creating hot
buckets with very few linked pairs. To detect them, the n-grams of all hot-bucket texts are counted
once.

An *isolated* text has so many n-grams unique to it that it cannot reach the similarity threshold
with any other hot-bucket text, so removing it from its hot buckets loses no links. It stays in its
other buckets, where it may match texts that were not counted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import split_words, window_hashes
from vitrine.llm.ngram_sets import ngrams
from vitrine.workspace import broadcast_if_small, materialize, prefilter_by_keys


def select_hot_bucket_texts(
    texts: DataFrame, signatures: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Materialize each hot-bucket text with its key, hot ``buckets`` and a unique id (``number``).

    ``texts`` has key and text, ``signatures`` has key and bands, and ``hot_buckets`` has bucket.
    """
    memberships = signatures.select("key", F.explode("bands").alias("bucket"))
    hot_memberships = memberships.join(
        broadcast_if_small(hot_buckets.select("bucket")), "bucket"
    )
    buckets_by_key = materialize(
        hot_memberships.groupBy("key").agg(F.collect_list("bucket").alias("buckets"))
    )
    hot_texts = (
        prefilter_by_keys(texts, buckets_by_key.select("key"))
        .join(buckets_by_key, "key")
        .dropDuplicates(["key"])
    )
    return materialize(hot_texts.withColumn("number", F.monotonically_increasing_id()))


def _find_singleton_ngrams(hot_texts: DataFrame, n: int) -> DataFrame:
    """Return n-gram hashes unique to one text, with that text's ``number`` and n-gram ``length``."""

    def emit_distinct_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit each hash once per batch with its text's id, or null if several texts contain it."""
        for batch in batches:
            words = split_words(batch["text"]).lower()
            ngram_hashes, lengths = ngrams(
                words.hashes(), words.offsets, n, window_hashes
            )
            row_idx = np.repeat(np.arange(len(lengths)), lengths)
            _, first_idx, inverse = np.unique(
                ngram_hashes, return_index=True, return_inverse=True
            )
            is_shared = np.bincount(inverse, row_idx != row_idx[first_idx][inverse]) > 0
            first_idx.sort()
            source_idx = pa.array(
                row_idx[first_idx], mask=is_shared[inverse[first_idx]]
            )
            source_rows = pa.record_batch(
                {"number": batch["number"], "length": lengths}
            ).take(source_idx)
            yield source_rows.append_column(
                "gram", pa.array(ngram_hashes[first_idx].view(np.int64))
            )

    texts = hot_texts.select("number", "text")
    ngram_groups = texts.mapInArrow(
        emit_distinct_ngrams, "number long, length long, gram long"
    ).groupBy("gram")
    source_aggs = (F.min(name).alias(name) for name in ("number", "length"))
    ngram_counts = ngram_groups.agg(F.count("*").alias("claims"), *source_aggs)
    return ngram_counts.filter("claims = 1 AND number IS NOT NULL")


def rebucket_isolated_texts(
    signatures: DataFrame, hot_texts: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Materialize ``signatures`` with each isolated text's hot buckets salted by its key.

    ``hot_texts`` comes from ``select_hot_bucket_texts``. Hash collisions and n-grams repeated within
    a text can only raise its similarity upper bound, so at worst it stays in its buckets.
    """
    singleton_counts = (
        _find_singleton_ngrams(hot_texts, n).groupBy("number", "length").count()
    )
    max_similarity = (F.col("length") - F.col("count")) / F.col("length")
    isolated_texts = hot_texts.join(
        singleton_counts.filter(max_similarity < threshold), "number", "left_semi"
    )

    def salt_hot_bucket(bucket: Column) -> Column:
        is_hot = F.array_contains("buckets", bucket)
        return F.when(is_hot, F.xxhash64("key", bucket)).otherwise(bucket)

    with_hot_buckets = signatures.join(
        isolated_texts.select("key", "buckets"), "key", "left"
    )
    return materialize(
        with_hot_buckets.withColumn(
            "bands", F.transform("bands", salt_hot_bucket)
        ).drop("buckets")
    )
