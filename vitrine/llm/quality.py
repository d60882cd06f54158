"""Score text quality with a k-nearest-neighbour classifier.

Each text is converted to TF-IDF term weights, which latent semantic analysis (Deerwester et al.,
1990) reduces to a low-dimensional vector. The labelled examples' vectors are broadcast. Exact
cosine similarities to all examples are computed in blocks, and the score is the
similarity-weighted mean label of the nearest ones.

Besides the words themselves, terms cover word shape, word length and repeat distance, because
low-quality text differs from prose more in form than in vocabulary.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import Words, mix64, split_words, configure_arrow_batch_size

MAX_EXAMPLES = 8192
DIMENSIONS = 48
NUM_NEIGHBOURS = 25
MIN_QUALITY_SCORE = 0.7

_WORD_TERMS = 512
_SHAPE_TERMS = 3 * 128
_LENGTH_TERMS = 24
_SCALE_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + 2 * _SCALE_TERMS
_BLOCK_ROWS = 128
_ROUNDING_DIGITS = 9


class QualityModel(NamedTuple):
    """The LSA projection matrix, with the training examples' latent vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's casing, plus its last character if that is an ASCII non-letter."""
    word_bytes = vocabulary.cast(pa.large_binary())
    last = np.array(
        pc.binary_slice(word_bytes, -1).to_numpy(zero_copy_only=False), "S1"
    )
    suffix = np.where(
        np.char.isalpha(last) | (last.view(np.uint8) > 127), 0, last.view(np.uint8)
    )
    is_upper, is_title = (
        np.asarray(fn(vocabulary)) for fn in (pc.utf8_is_upper, pc.utf8_is_title)
    )
    return np.select([is_title, is_upper], [128, 256], 0) + suffix


def _repeat_distance_buckets(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of each hash's distance to its prior occurrence in the text, or 0."""
    entries = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = entries.astype(np.uint32).astype(np.int64)
    is_repeat = (np.diff(entries >> 32) == 0) & (np.diff(text_idx[positions]) == 0)
    distances = np.zeros(len(hashes))
    distances[positions[1:][is_repeat]] = np.diff(positions)[is_repeat]
    return np.frexp(distances)[1]


def term_weights(words: Words) -> np.ndarray:
    """Return, per text, the square root of each term's relative frequency in its feature group."""
    text_idx = words.owners()
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    prev_hashes = np.where(np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), 0)
    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _LENGTH_TERMS) - 1
    feature_groups = (
        ((hashes % _WORD_TERMS).view(np.int64), _WORD_TERMS),
        (_word_shapes(words.vocabulary)[words.codes], _SHAPE_TERMS),
        (lengths[words.codes], _LENGTH_TERMS),
        (_repeat_distance_buckets(hashes, text_idx), _SCALE_TERMS),
        (_repeat_distance_buckets(mix64(prev_hashes) + hashes, text_idx), _SCALE_TERMS),
    )
    counts = [
        np.bincount(text_idx * width + terms, minlength=len(n_words) * width).reshape(
            -1, width
        )
        for terms, width in feature_groups
    ]
    return np.sqrt(
        np.hstack(counts) / np.maximum(n_words, 1)[:, None], dtype=np.float32
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _fit_lsa_model(
    weights: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Fit a projection from the TF-IDF matrix's top right singular vectors, pre-scaled by IDF."""
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
    for start in range(0, len(weights), _BLOCK_ROWS):
        block = _normalize_rows(weights[start : start + _BLOCK_ROWS] * idf)
        gram += block.T @ block
    eigvals, eigvecs = np.linalg.eigh(gram)
    projection = (
        idf[:, None] * eigvecs[:, eigvals > 10**-_ROUNDING_DIGITS][:, -dimensions:]
    )
    return QualityModel(
        projection, _normalize_rows(weights @ projection), labels.astype(float)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the LSA model on at most ``max_examples`` labelled documents and store their vectors.

    Sampling takes the smallest id hashes, so it is pseudorandom but deterministic. Texts stay on
    the executors; 4 KB of term weights per example are collected to the driver.

    Labels other than 0 and 1, labels without a document and texts without words are skipped.
    Duplicate rows count once. If an id has conflicting labels, both are used.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<float>")
    def compute_weights(texts: pa.Array) -> pa.Array:
        flat = term_weights(split_words(texts)).ravel()
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * _NUM_TERMS, flat)

    texts = docs.select(id_col, text_col).toDF("id", "text")
    int_labels = labels.select(id_col, F.col(label_col).cast("int")).toDF("id", "label")
    valid_labels = (
        int_labels.filter("label IN (0, 1)").distinct().join(texts, "id", "left_semi")
    )
    sampled = valid_labels.orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)
    examples = (
        texts.join(F.broadcast(sampled), "id")
        .filter(F.col("text").rlike(r"\S"))
        .distinct()
    )
    features = examples.select("id", "label", compute_weights("text").alias("weights"))
    table = features.orderBy(*features.columns).limit(max_examples).toArrow()
    matrix = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    return _fit_lsa_model(matrix, table["label"].to_numpy(), dimensions)


def predict_knn_scores(
    model: QualityModel, texts: pa.Array, neighbours: int
) -> np.ndarray:
    """Return the mean label of each text's nearest examples, weighted by cosine similarity."""
    weights = term_weights(split_words(texts))
    scores = np.full(len(weights), model.labels.mean() if len(model.labels) else 1.0)
    kth = -min(neighbours, len(model.labels))
    for start in range(0, len(weights) if kth else 0, _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        cosines = _normalize_rows(weights[block] @ model.projection) @ model.examples.T
        # Include ties with the k-th neighbour so the score does not depend on example order.
        thresholds = (
            np.partition(cosines, kth, axis=1)[:, [kth]] - 10**-_ROUNDING_DIGITS
        )
        rows, cols = np.nonzero(cosines > np.maximum(thresholds, 0))
        total_weight = np.bincount(rows, cosines[rows, cols], len(cosines))
        positive_weight = np.bincount(
            rows, cosines[rows, cols] * model.labels[cols], len(cosines)
        )
        np.divide(
            positive_weight, total_weight, out=scores[block], where=total_weight > 0
        )
    return np.where(weights.any(axis=1), scores.round(_ROUNDING_DIGITS), 0.0)


def _score_column(
    docs: DataFrame, model: QualityModel, neighbours: int, text_col: str
) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            predict_knn_scores(QualityModel(*broadcast_model.value), texts, neighbours)
        )

    return score(text_col)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = NUM_NEIGHBOURS,
    text_col: str = "text",
) -> DataFrame:
    """Add a quality ``score`` in [0, 1], based only on each row's full text, without a shuffle.

    Null and blank texts score 0. A text with no similar example gets the examples' mean label, or
    1 if the model has no examples. Identical texts get the same score, and empty input gives empty
    output. An existing ``score`` column is overwritten; all other columns are preserved.
    """
    return docs.withColumn("score", _score_column(docs, model, neighbours, text_col))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_QUALITY_SCORE,
    neighbours: int = NUM_NEIGHBOURS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score`` in ``score_quality``, unchanged."""
    return docs.filter(_score_column(docs, model, neighbours, text_col) >= min_score)
