"""Detect benchmark contamination in training documents by winnowing, using only built-in functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram and keeps the minimum hash in
each sliding window of words. Texts that share a full window select the same k-gram from it, so a
join on these fingerprints has no false negatives. Each match is then expanded to its surrounding
windows and verified against the benchmark text, so hash collisions cause no false positives.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import (
    transform_windows,
    let,
    lower_ascii,
    merge_spans,
    row_key,
    span,
    unique_column_name,
)
from vitrine.workspace import broadcast_if_small, materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# Applied after lowercasing. Matches runs of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_SEGMENT_WORDS = 256
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_BYTES_PER_BROADCAST_ROW = 64


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.coalesce(text_col, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _winnow_width(length: int, window: int) -> int:
    """Return the winnowing width for ``length``-word windows. Halving limits the distinct widths."""
    while window > length:
        window //= 2
    return window


def _transform_fixed_windows(
    items: Column, length: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Like ``transform_windows`` for a fixed length, but index elements instead of copying them."""

    def map_windows(array: Column) -> Column:
        def apply_to_window(first: Column, start: Column) -> Column:
            return func(
                [first, *(F.get(array, start + n) for n in range(1, length))], start
            )

        num_windows = F.greatest(F.size(array) - length + 1, F.lit(0))
        return F.slice(F.transform(array, apply_to_window), 1, num_windows)

    return let(items, map_windows)


def winnow(words: Column, width: int) -> Column:
    """Select the minimum-hash k-gram in each window of ``width`` words, with k = width // 2 + 1.

    Each result is a long with the hash in the high bits and the position in the low bits, so ties
    resolve to the leftmost k-gram.
    """
    k = width // 2 + 1
    packed_hashes = _transform_fixed_windows(
        words, k, lambda gram, pos: F.shiftleft(F.xxhash64(*gram), _POSITION_BITS) + pos
    )
    if width == k:
        return packed_hashes
    return F.array_distinct(
        _transform_fixed_windows(
            packed_hashes, width - k + 1, lambda hashes, _: F.least(*hashes)
        )
    )


def _unpack_fingerprint(packed_hash: Column) -> Column:
    return F.shiftright(packed_hash, _POSITION_BITS).alias("fingerprint")


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(_POSITION_MASK).cast("int")


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows as item_id, length and passage (space-joined words)."""
    tokenized = items.select("item_id", _tokenize("text").alias("words"))
    length = F.greatest(F.least(F.size("words"), F.lit(window)), F.lit(1))
    passages = transform_windows(
        F.col("words"), length, lambda words, _: F.array_join(words, " ")
    )
    windows = tokenized.select(
        "item_id", length.alias("length"), F.explode(passages).alias("passage")
    )
    return windows.distinct()


def _item_fingerprints(
    windows: DataFrame, width_by_length: dict[int, int]
) -> DataFrame:
    """Return one row per fingerprint with its extents: offset in the window and window length.

    A fingerprint has fewer extents than the window size squared, however many items share it.
    """
    words = F.split("passage", " ")
    first_hashes = (
        F.when(F.col("length") == length, winnow(words, width)[0])
        for length, width in width_by_length.items()
    )
    fingerprinted = windows.select("length", F.coalesce(*first_hashes).alias("mark"))
    extent = F.struct(_unpack_position(F.col("mark")).alias("lead"), "length")
    return fingerprinted.groupBy(_unpack_fingerprint(F.col("mark"))).agg(
        F.collect_set(extent).alias("extents")
    )


def _document_fingerprints(
    tokenized: DataFrame, widths: Sequence[int], window: int
) -> DataFrame:
    """Return one row per fingerprint, with enough context to cover any window containing it.

    Texts are first split into segments that overlap by a window, to bound row size. Each segment
    also emits a null-fingerprint row, so documents without matches stay in the result.
    """
    words = F.col("words")

    def build_segment(start: Column) -> Column:
        segment_words = F.slice(words, start + 1, _SEGMENT_WORDS + window - 1)
        return F.struct(start.alias("segment_start"), segment_words.alias("words"))

    segments = F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(_SEGMENT_WORDS)), build_segment
    )
    packed_hashes = F.concat(
        F.array(F.lit(None)), *(winnow(words, width) for width in widths)
    )
    position = _unpack_position(F.col("mark"))
    context_offset = F.greatest(position - window // 2, F.lit(0))
    n_words = F.size(words).cast("long").alias("n_words")
    return (
        tokenized.select("key", n_words, segments.alias("segments"))
        .select("key", "n_words", F.inline_outer("segments"))
        .withColumn("marks", packed_hashes)
        .withColumn("mark", F.explode_outer("marks"))
        .select(
            "key",
            "n_words",
            _unpack_fingerprint(F.col("mark")),
            (F.col("segment_start") + position).alias("position"),
            (F.col("segment_start") + context_offset).alias("context_start"),
            F.slice(
                words, context_offset + 1, position - context_offset + window
            ).alias("context"),
        )
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    id_col: str,
    text_col: str,
    max_bytes: int,
) -> DataFrame:
    """Return key, n_words and each matched window's item_id, start and length, if any."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = materialize(_item_windows(items, window))
    row_bytes = F.octet_length("passage") + _BYTES_PER_BROADCAST_ROW
    bytes_by_length = dict(windows.groupBy("length").agg(F.sum(row_bytes)).collect())
    width_by_length = {
        length: _winnow_width(length, window) for length in bytes_by_length or [window]
    }
    fingerprints = materialize(_item_fingerprints(windows, width_by_length))
    if sum(bytes_by_length.values()) <= max_bytes:
        windows = F.broadcast(windows)
        fingerprints = F.broadcast(fingerprints)

    tokenized = docs.select(
        row_key(id_col, text_col).alias("key"), _tokenize(text_col).alias("words")
    )
    doc_fingerprints = _document_fingerprints(
        tokenized, sorted(set(width_by_length.values())), window
    )
    hits = doc_fingerprints.join(fingerprints, "fingerprint", "left")
    hits = hits.filter(F.col("extents").isNotNull() | F.col("position").isNull())
    hits = hits.withColumn("extent", F.explode_outer("extents"))

    start = F.col("position") - F.col("extent.lead")
    context_start = F.col("context_start")
    window_words = F.slice("context", start - context_start + 1, "extent.length")
    passage = F.when(start >= context_start, F.array_join(window_words, " "))
    candidates = hits.select(
        "key", "n_words", start.alias("start"), passage.alias("passage")
    )
    return candidates.join(windows, "passage", "left").drop("passage")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item.

    ``items`` has item_id and text columns. A window is ``window`` consecutive words of an item, or
    the whole item if it is shorter. Words are runs of letters, digits and non-ASCII characters,
    compared after ASCII lowercasing. The corpus is scanned once. Its text is not shuffled as long
    as the benchmark windows fit in ``max_broadcast_bytes``; otherwise, both joins shuffle.

    Returns the id, n_words, n_hit, ``spans`` (merged word ranges) and the sorted ``item_ids``.

    Null and empty texts in either table have no words. Rows are deduplicated on id and text, and a
    null id is treated as a regular value. Items with a null id still match but are omitted from
    ``item_ids``. Empty ``items`` yields no matches, and empty ``docs`` yields no rows. Other
    columns are ignored.
    """
    matches = _find_matches(docs, items, window, id_col, text_col, max_broadcast_bytes)
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    matches_by_doc = matches.groupBy("key", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_set(positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return matches_by_doc.select(
        F.col("key.id").alias(id_col),
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        merge_spans(F.transform("hit", lambda pos: span(pos, pos + 1))).alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, with all columns unchanged."""
    matches = _find_matches(docs, items, window, id_col, text_col, MAX_BROADCAST_BYTES)
    key_col = unique_column_name(docs, "contaminated")
    contaminated_keys = (
        matches.filter(F.col("length").isNotNull())
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        row_key(id_col, text_col) == F.col(key_col),
        "left_anti",
    )
