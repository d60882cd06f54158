"""Deduplicate substrings across documents using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams, so identical windows have the same
minimiser. Consecutive windows usually share one and are shuffled to its bucket as a single packed
string: a super-k-mer (Li et al., 2013; Deorowicz et al., 2015). Each bucket sorts its windows by
their words. Hashes are used only for partitioning, so the result is exact.

Minimiser frequencies are counted first. A minimiser found in only one document cannot indicate a
duplicate, so its text is not sent to a bucket. Hot minimisers are salted across several buckets,
and only the earliest occurrences in each bucket are compared in a second pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    configure_arrow_batch_size,
    window_hashes,
    window_ranks,
)
from vitrine.llm.columns import (
    keyed_schema,
    let,
    merge_spans,
    row_key,
    span,
    unique_column_name,
)
from vitrine.workspace import materialize

WINDOW_WORDS = 50
BUCKET_ROWS = 2048

# In Java regexes, \s matches the space and the characters from tab to carriage return.
_WORD, _SPACE = r"\S+", r"\s"


def tokenize(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _locate_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, word offset in the batch and word offset in its text."""
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    word_idx = concat_ranges(words.offsets[:-1], counts)
    return text_idx, word_idx, (word_idx - words.offsets[text_idx]).astype(np.int32)


def _window_runs(
    is_run_start: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window index and exclusive end word of each run of consecutive windows."""
    run_idx = np.flatnonzero(is_run_start)
    return run_idx, (
        starts[run_idx] + np.diff(run_idx, append=len(is_run_start)) + window - 1
    ).astype(np.int32)


def _locate_super_kmers(texts: DataFrame, window: int) -> DataFrame:
    """Return the key, minimiser, start and end of each super-k-mer.

    Each is shorter than ``2 * window`` words, even in highly repetitive text.
    """
    ngram_size = max(window // 3, 1)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            text_idx, word_idx, starts = _locate_windows(words, window)
            ngram_hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
            minimisers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[
                word_idx
            ]
            is_boundary = (starts == 0) | (minimisers != np.roll(minimisers, 1))
            offset_in_run = word_idx - np.maximum.accumulate(
                np.where(is_boundary, word_idx, 0)
            )
            run_idx, ends = _window_runs(offset_in_run % window == 0, starts, window)
            columns = [
                batch["key"].take(text_idx[run_idx]),
                minimisers[run_idx],
                starts[run_idx],
                ends,
            ]
            yield pa.record_batch(columns, ["key", "minimiser", "start", "end"])

    return texts.mapInArrow(
        locate, keyed_schema(texts, "minimiser long, start int, end int")
    )


def _assign_buckets(super_kmers: DataFrame, bucket_rows: int) -> DataFrame:
    """Bucket the super-k-mers whose minimiser occurs in multiple documents; group by document."""
    minimiser_stats = super_kmers.groupBy("minimiser").agg(
        F.count("*").alias("rows"), (F.min("key.id") < F.max("key.id")).alias("shared")
    )
    # Materialize so the join below reads two plain shuffles, which lets Spark split skewed keys.
    shared = materialize(minimiser_stats.filter("shared").drop("shared"))
    n_buckets = (shared.agg(F.sum("rows")).first()[0] or 0) // bucket_rows + 1
    n_salts = F.ceil(F.col("rows") / bucket_rows)
    salt = F.pmod(F.xxhash64("key", "start"), n_salts)
    bucket = F.pmod(F.xxhash64("minimiser", salt), F.lit(n_buckets))
    route = F.struct(
        "start", "end", bucket.alias("bucket"), (n_salts > 1).alias("dealt")
    )
    routed = super_kmers.join(shared, "minimiser")
    return routed.groupBy("key").agg(F.collect_list(route).alias("routes"))


def _pack_super_kmers(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per routed super-k-mer, with its words concatenated in ``packed``."""

    def pack(words: Column, route: Column) -> Column:
        kmer_words = F.slice(words, route["start"] + 1, route["end"] - route["start"])
        fields = (route[name].alias(name) for name in ("start", "bucket", "dealt"))
        return F.struct(*fields, F.concat_ws(" ", kmer_words).alias("packed"))

    packed = let(
        tokenize(F.col("text")),
        lambda words: F.transform("routes", lambda route: pack(words, route)),
    )
    return texts.join(routes, "key").select("key", F.inline(packed))


def _dedup_bucket(bucket: pa.Table, window: int) -> pa.Table:
    """Return a bucket's duplicate spans and the windows that need a cross-bucket comparison.

    The latter are the bucket's earliest occurrences of windows with a salted minimiser. Their text
    is returned in ``unsettled``.
    """
    keys = bucket["key"].combine_chunks()
    packed = bucket["packed"].combine_chunks()
    words = split_words(packed)
    text_idx, word_idx, positions = _locate_windows(words, window)
    ranks = window_ranks(words.codes, window)[word_idx]
    doc_ranks = (
        pc.rank(keys.field("id"), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)[text_idx]
    )
    min_doc_ranks = np.full(ranks.max() + 1, doc_ranks.max())
    np.minimum.at(min_doc_ranks, ranks, doc_ranks)
    is_duplicate = min_doc_ranks[ranks] < doc_ranks
    is_unresolved = ~is_duplicate & bucket["dealt"].to_numpy()[text_idx]

    starts = bucket["start"].to_numpy()[text_idx] + positions
    run_idx, ends = _window_runs(
        (positions == 0) | ~is_duplicate | ~np.roll(is_duplicate, 1), starts, window
    )
    output_mask = (is_duplicate | is_unresolved)[run_idx]
    run_idx = run_idx[output_mask]
    ends = ends[output_mask]

    text = " ".join(packed.to_pylist())
    offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes] + 1
    )
    slices = zip(
        is_unresolved[run_idx],
        offsets[word_idx[run_idx]],
        offsets[word_idx[run_idx] + window] - 1,
    )
    window_texts = pa.array(
        [text[a:b] if unresolved else None for unresolved, a, b in slices], pa.string()
    )
    columns = [keys.take(text_idx[run_idx]), starts[run_idx], ends, window_texts]
    return pa.table(columns, ["key", "start", "end", "unsettled"])


def _find_duplicate_spans(texts: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Return the key and merged ``spans`` of each text that repeats an earlier text's window."""
    super_kmers = materialize(
        _locate_super_kmers(texts.filter("key.id IS NOT NULL"), window)
    )
    packed = _pack_super_kmers(texts, _assign_buckets(super_kmers, bucket_rows))
    candidates = packed.groupBy("bucket").applyInArrow(
        lambda bucket: _dedup_bucket(bucket, window),
        keyed_schema(packed, "start int, end int, unsettled string"),
    )
    is_resolved = F.col("unsettled").isNull()
    window_spec = Window.partitionBy(
        "unsettled", F.when(is_resolved, F.xxhash64("key", "start"))
    )
    is_later_doc = F.dense_rank().over(window_spec.orderBy("key.id")) > 1
    duplicates = candidates.withColumn("repeated", is_resolved | is_later_doc).filter(
        "repeated"
    )
    spans = F.collect_set(span(F.col("start"), F.col("end")))
    return duplicates.groupBy("key").agg(merge_spans(spans).alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans``, and their trailing whitespace, from ``text``."""

    def rebuild_text(tokens: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(tokens)))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.concat_ws(
            "", F.regexp_extract(text, f"^{_SPACE}*", 0), F.flatten(segments)
        )

    return let(F.regexp_extract_all(text, F.lit(f"{_WORD}{_SPACE}*"), 0), rebuild_text)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    report_col: str = "repeats",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    A window is ``window`` consecutive words, split on ASCII whitespace and compared without
    normalization. Duplicates are detected on the original input, and the remaining text keeps its
    whitespace. ``bucket_rows`` is the target number of super-k-mers per bucket and does not affect
    the result.

    Every row is returned with its deduplicated text and a struct ``report_col`` of n_words,
    n_removed and ``spans`` (the removed word ranges). An existing column with that name is
    overwritten; all other columns are preserved.

    Null, empty and short texts are unchanged, as are repeats within a single document. Rows with
    the same id are not deduplicated against each other. Rows with a null id are excluded from
    matching.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    configure_arrow_batch_size(docs.sparkSession)
    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "found_spans")
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    texts = keyed.select(F.col(text_col).alias("text"), F.col(key_col).alias("key"))
    duplicates = _find_duplicate_spans(texts, window, bucket_rows).toDF(
        key_col, spans_col
    )

    text = F.col(text_col)
    spans = F.coalesce(spans_col, F.array())
    n_removed = F.aggregate(spans, F.lit(0), lambda acc, x: acc + x["end"] - x["start"])
    report = F.struct(
        F.size(tokenize(text)).cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
    )
    deduped_text = F.when(F.col(spans_col).isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    # Reading the id from the key lets both joins reuse one shuffle if the input has only id and text.
    output_columns = {
        id_col: F.col(key_col)["id"],
        text_col: deduped_text,
        report_col: report,
    }
    joined = keyed.join(duplicates, key_col, "left")
    return joined.withColumns(output_columns).drop(key_col, spans_col)
