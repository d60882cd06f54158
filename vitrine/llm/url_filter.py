"""Allow or block URLs by rules, and the rest by a ratio of character language models.

The URLs that rules allow and those that they block each train a Markov model over characters. Its
order varies: Witten-Bell smoothing (1991) trusts a longer context only as far as the counts bear it
out. A URL's score is the difference of its two log-likelihoods per character. URLs that were kept
out of the counts then calibrate the score. Only built-in functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import transform_windows, lower_ascii, row_key
from vitrine.workspace import broadcast_if_small, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CONTEXT_CHARACTERS = 4
BLOCK_THRESHOLD = 0.5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
_MIN_VARIANCE = 1e-6


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, wherever the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """How results refer to the rule."""
        return self.host + self.path


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits. On a tie the longer host wins, then block."""
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    ranked = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )
    fits = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruled")
            ),
        )
        for rule in reversed(ranked)
    )
    return F.coalesce(*fits, F.lit(None).cast("struct<rule string, ruled string>"))


def _explode_char_ngrams(urls: DataFrame, order: int, *kept: str) -> DataFrame:
    """A ``gram`` for each character of a URL and for its end, with the ``order`` before it."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    grams = transform_windows(
        F.split(padded, ""), order + 1, lambda gram, _: F.array_join(gram, "")
    )
    return urls.select(*kept, F.explode(grams).alias("gram"))


def _log_likelihood_ratios(urls: DataFrame, order: int) -> DataFrame:
    """For each gram of any URL, the log of P(last character | allowed) over P(it | blocked).

    Only the longest grams are counted in the URLs; the shorter ones are summed from those.
    """
    taught = (
        F.count_if(F.col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    )
    counts = materialize(
        _explode_char_ngrams(urls, order, "teaches").groupBy("gram").agg(*taught)
    )
    endings = F.array(
        *(F.right("gram", F.lit(length + 1)) for length in range(order + 1))
    )
    suffixes = counts.withColumn("suffix", F.explode(endings))

    seen = suffixes.groupBy("suffix").agg(
        *(F.sum(v).alias(f"{v}_seen") for v in VERDICTS)
    )
    seen = materialize(
        seen.withColumn("context", F.left("suffix", F.length("suffix") - 1))
    )
    contexts = seen.groupBy("context").agg(
        *(F.sum(f"{v}_seen").alias(f"{v}_total") for v in VERDICTS),
        *(F.count_if(F.col(f"{v}_seen") > 0).alias(f"{v}_kinds") for v in VERDICTS),
    )
    evidence = seen.join(contexts, "context").drop("context")
    level = F.struct(F.length("suffix"), *evidence.columns)
    levels = suffixes.join(evidence, "suffix").groupBy("gram")

    def probability(verdict: str) -> Column:
        def refine(shorter: Column, level: Column) -> Column:
            count, total, kinds = (
                level[f"{verdict}_{of}"] for of in ("seen", "total", "kinds")
            )
            return F.when(
                total > 0, (count + kinds * shorter) / (total + kinds)
            ).otherwise(shorter)

        return F.aggregate(
            F.sort_array(F.collect_list(level)), F.lit(_UNSEEN_CHAR_PROBABILITY), refine
        )

    return levels.agg(F.log(probability(ALLOW) / probability(BLOCK)).alias("log_ratio"))


def _fit_calibration(scored: DataFrame) -> tuple[float, float]:
    """Slope and midpoint that turn a score into log odds, for two normal classes of equal weight.

    Where the held-out URLs lack a class or do not separate the two, the score itself is used.
    """
    held_out = F.when(F.col("teaches").isNull(), F.col("score"))
    moments = (F.count("teaches"), F.avg(held_out), F.var_pop(held_out))
    found = {row[0]: row[1:] for row in scored.groupBy("ruled").agg(*moments).collect()}
    taught, means, variances = zip(
        *(found.get(verdict, (0, None, None)) for verdict in VERDICTS)
    )
    if not all(taught):
        return 0.0, 0.0
    if None in means or means[0] <= means[1]:
        return 1.0, 0.0
    return (means[0] - means[1]) / max(sum(variances) / 2, _MIN_VARIANCE), sum(
        means
    ) / 2


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = CONTEXT_CHARACTERS,
    block_below: float = BLOCK_THRESHOLD,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Give each URL the verdict of its longest fitting rule, or else that of the models.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z in lower
    case, and the path from there to ``?`` or ``#``. Four fifths of the ruled URLs, chosen by hash,
    are counted, and the others calibrate. The models block a URL whose ``allow_probability`` is
    under ``block_below``.

    Returns the id, host, path, rule, verdict, score and allow_probability for every row.

    A null URL is an empty one, and without ``://`` host and path are empty. Repeated rows are each
    counted and judged. Unless URLs of both verdicts were counted, the probability is 0.5. An empty
    table gives no rows, and other columns are ignored.
    """
    url = F.coalesce(url_col, F.lit(""))
    parts = pages.select(
        row_key(id_col, url_col).alias("key"),
        lower_ascii(url).alias("url"),
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    ruled = parts.withColumn("fit", _longest_matching_rule(rules)).select(
        *parts.columns, "fit.*"
    )
    counted = F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(_NUM_FOLDS)) > 0
    urls = materialize(ruled.withColumn("teaches", F.when(counted, F.col("ruled"))))

    ratios = _explode_char_ngrams(urls, order, "key").join(
        broadcast_if_small(_log_likelihood_ratios(urls, order)), "gram"
    )
    scores = ratios.groupBy("key").agg(F.round(F.avg("log_ratio"), 9).alias("score"))
    scored = materialize(urls.drop("url").join(scores, "key"))

    slope, midpoint = _fit_calibration(scored)
    probability = 1 / (1 + F.exp(slope * (midpoint - F.col("score"))))
    modelled = F.when(probability < block_below, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("key.id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("ruled", modelled).alias("verdict"),
        "score",
        probability.alias("allow_probability"),
    )
