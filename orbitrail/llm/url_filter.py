"""URL filtering with host/path rules, falling back to the likelihood ratio of two character-level language models.

One model is trained on accepted URLs and the other on rejected URLs. Both are variable-order Markov models with
Witten-Bell smoothing: a character is predicted from the longest context that survives pruning, interpolated with the
lower orders. A URL's score is the difference between its per-character log-likelihoods. Platt scaling (Platt, 1999),
fitted on held-out URLs, converts the score to a block probability.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.llm.texts import to_bytes_list, lower_ascii, map_texts
from orbitrail.operators.joins import broadcast_if_small, for_skewed_join
from orbitrail.schemas import DOUBLE
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

# Sentinel characters marking the start and end of a URL.
_START, _END = "\x02", "\x03"

# Uniform prior probability of a character.
_UNIFORM_PROBABILITY = 1 / 256

# One in CALIBRATION_FOLDS labelled URLs is held out for calibration. Scores are grouped into bins of width SCORE_STEP.
CALIBRATION_FOLDS = 5
SCORE_STEP = 0.005

# Models with up to this many n-grams (at most 32 bytes each) are broadcast. Larger models stay distributed
# and are joined to the n-grams of the URLs.
BROADCAST_GRAMS = 500_000

# Multiplier of the rolling hash used for n-gram and context lookups.
_HASH_BASE = 0x9E3779B97F4A7C15


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class _HashLookup(NamedTuple):
    """A lookup table from string hashes to numeric values, backed by arrays sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray | float:
        if not len(self.keys):
            return default
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class MarkovModel(NamedTuple):
    """Interpolated n-gram model: P(char | context) = share(n-gram) + escape(context) * P(char | shorter context)."""

    shares: _HashLookup
    escapes: _HashLookup
    max_order: int

    def log_likelihoods(self, urls: Sequence[str]) -> np.ndarray:
        """Return the mean per-character log-probability of each URL, including the end marker."""
        lengths = np.array([len(url) + 1 for url in urls])
        codes = _code_points(
            "".join(_START * self.max_order + url + _END for url in urls)
        )
        positions = np.arange(lengths.sum()) + np.repeat(
            np.arange(1, len(urls) + 1) * self.max_order, lengths
        )
        probability = np.full(len(positions), _UNIFORM_PROBABILITY)
        for context_hashes in _iter_context_hashes(codes, positions, self.max_order):
            ngram_hashes = context_hashes * _HASH_BASE + codes[positions]
            probability = (
                self.shares.get(ngram_hashes, 0.0)
                + self.escapes.get(context_hashes, 1.0) * probability
            )
        return (
            np.add.reduceat(np.log(probability), np.cumsum(lengths) - lengths) / lengths
        )


@dataclass(frozen=True)
class UrlModel:
    """Both language models as (``rejected``, ``gram``, ``share``) rows, with the Platt scaling coefficients."""

    grams: DataFrame
    max_order: int
    slope: float = 0.0
    intercept: float = 0.0

    def with_score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the rejected-to-accepted log-likelihood ratio of ``url`` in nats per character.

        A null URL is scored as an empty string. Model size affects only the execution plan.
        """
        score_fn = (
            _score_with_broadcast
            if self.grams.count() <= BROADCAST_GRAMS
            else _score_with_joins
        )
        return score_fn(rows, self.grams, self.max_order)

    def block_probability(self, score: Column) -> Column:
        """Return the calibrated probability that a URL with this score should be blocked."""
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    max_block_probability: float = 0.5,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability``.

    The longest matching rule applies, with ties broken by rule order. Unmatched URLs are blocked if their
    probability exceeds ``max_block_probability``. If ``model`` is omitted, one is trained on the URLs that match a
    rule. A null URL, or one without ``://``, has an empty host and path. Rows are classified independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    urls = urls.withColumns(dict(zip(("host", "path"), parse_host_and_path("url"))))
    urls = urls.withColumn("rule", _match_rule(F.col("host"), F.col("path"), rules))
    model = model or fit_url_model(
        urls.select("url", (F.col("rule.verdict") == BLOCK).alias("rejected"))
    )

    probability = model.block_probability(F.col("score"))
    verdict = F.coalesce(
        "rule.verdict",
        F.when(probability > max_block_probability, BLOCK).otherwise(ALLOW),
    )
    return model.with_score(urls).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path without its query or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def fit_url_model(
    labelled: DataFrame, max_order: int = 5, min_gain: float = 1.0, min_count: int = 2
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``rejected``, dropping duplicates and rows with nulls.

    N-grams of up to ``max_order`` + 1 characters are counted across all URLs. A context is retained if its
    log-likelihood gain over the next lower order is at least ``min_gain`` nats per free parameter; a value of 1
    corresponds to the Akaike information criterion (AIC). Its n-grams are retained if they occur at least
    ``min_count`` times, with no cap on their number. All others back off to shorter contexts. If either class has no
    examples, there is no likelihood ratio and every URL gets probability 0.5.

    Calibration uses a 20% holdout scored by models trained on the rest. The models are then refitted on all URLs.
    """
    deduped = (
        labelled.select(F.make_valid_utf8("url").alias("url"), "rejected")
        .dropna()
        .distinct()
    )
    examples = checkpointed(
        deduped.withColumn(
            "held_out", F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
        )
    )
    label_splits = examples.select("rejected", "held_out").distinct().collect()
    # Small datasets may not have both classes in both splits. In that case, calibrate on the training data.
    use_holdout = len(label_splits) == 4
    training = examples.where(~F.col("held_out")) if use_holdout else examples

    def fit_ngrams(urls: DataFrame) -> DataFrame:
        return _prune_ngrams(_count_ngrams(urls, max_order), min_gain, min_count)

    model = UrlModel(fit_ngrams(training), max_order)
    if len({row.rejected for row in label_splits}) < 2:
        return model

    scored = model.with_score(examples.where("held_out") if use_holdout else examples)
    score_bins = scored.groupBy(F.round(F.col("score") / SCORE_STEP).alias("step"))
    histogram = score_bins.agg(
        F.count_if("rejected"), F.count_if(~F.col("rejected"))
    ).collect()
    bin_indices, rejected, accepted = np.array(sorted(histogram)).T
    slope, intercept = _fit_logistic_curve(bin_indices * SCORE_STEP, rejected, accepted)
    num_correct = np.where(
        slope * bin_indices * SCORE_STEP + intercept > 0, rejected, accepted
    ).sum()
    log.info(
        "the URL model is right on %d of %d calibration URLs",
        num_correct,
        rejected.sum() + accepted.sum(),
    )
    return UrlModel(
        fit_ngrams(examples) if use_holdout else model.grams,
        max_order,
        slope,
        intercept,
    )


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _longest_ngrams(max_order: int) -> Column:
    """Extract all n-grams of length ``max_order`` + 1 from the ``url`` column, padded with start and end markers."""
    padded = F.concat(F.lit(_START * max_order), "url", F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{max_order + 1}}}))."))


def _ngram_suffixes(max_order: int) -> Column:
    return F.array(
        *(F.right("gram", F.lit(order + 1)) for order in range(max_order + 1))
    )


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _count_ngrams(examples: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams per class. Each ``gram`` is a character preceded by up to ``max_order`` characters of context."""
    longest_ngrams = examples.select(
        "rejected", F.explode(_longest_ngrams(max_order)).alias("gram")
    )
    counts = longest_ngrams.groupBy("rejected", "gram").count()
    # Derive lower-order counts from the highest-order aggregate, which is much smaller than the input.
    counts = counts.select(
        "rejected", F.explode(_ngram_suffixes(max_order)).alias("gram"), "count"
    )
    return counts.groupBy("rejected", "gram").agg(F.sum("count").alias("count"))


def _prune_ngrams(counts: DataFrame, min_gain: float, min_count: int) -> DataFrame:
    """Return n-grams that meet ``min_count`` and whose context meets ``min_gain``, with their Witten-Bell ``share``."""
    # Window partitions are bounded by the alphabet size: a context has one row per distinct next character.
    context_window = Window.partitionBy("rejected", _ngram_context())
    count = F.col("count")
    totals = {
        "total": F.sum(count).over(context_window),
        "followers": F.count("*").over(context_window),
    }
    counts = checkpointed(counts.withColumns(totals))
    lower_order = counts.select(
        "rejected",
        F.col("gram").alias("ending"),
        (count / F.col("total")).alias("expected"),
        (F.col("followers") - 1).alias("freedom"),
    )
    gain = F.sum(count * F.log(count / F.col("total") / F.col("expected"))).over(
        context_window
    )
    joined = counts.withColumn("ending", F.substr("gram", F.lit(2))).join(
        lower_order, ["rejected", "ending"], "left"
    )
    flagged = joined.withColumn(
        "tells", F.coalesce(gain >= min_gain * F.col("freedom"), F.lit(True))
    )
    discounted_probability = count / (F.col("total") + F.col("followers"))
    retained = flagged.where(F.col("tells") & (count >= min_count))
    return checkpointed(
        retained.select("rejected", "gram", discounted_probability.alias("share"))
    )


def _score_with_broadcast(
    rows: DataFrame, grams: DataFrame, max_order: int
) -> DataFrame:
    """Score URLs with broadcast models to avoid a shuffle."""
    ngram_table = grams.toArrow().sort_by("gram")
    is_rejected = ngram_table["rejected"].to_numpy()
    models = [
        _build_markov_model(ngram_table.filter(mask), max_order)
        for mask in (~is_rejected, is_rejected)
    ]
    broadcast_models = rows.sparkSession.sparkContext.broadcast(models)

    def score_batch(texts: pa.BinaryArray) -> np.ndarray:
        accepted_model, rejected_model = broadcast_models.value
        urls = [text.decode() for text in to_bytes_list(texts)]
        return rejected_model.log_likelihoods(urls) - accepted_model.log_likelihoods(
            urls
        )

    return rows.withColumn("score", map_texts(lambda: score_batch, DOUBLE, "url"))


def _score_with_joins(rows: DataFrame, grams: DataFrame, max_order: int) -> DataFrame:
    """Score each distinct n-gram once, average the scores per URL, and join the result back to the input rows."""
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    urls = checkpointed(
        rows.select(url.alias("url"))
        .distinct()
        .withColumn("url_no", F.monotonically_increasing_id())
    )
    url_ngrams = urls.select(
        "url_no", F.explode(_longest_ngrams(max_order)).alias("gram")
    )
    log_ratios = broadcast_if_small(
        _compute_log_ratios(url_ngrams.select("gram").distinct(), grams, max_order)
    )
    mean_scores = (
        url_ngrams.join(log_ratios, "gram")
        .groupBy("url_no")
        .agg(F.avg("ratio").alias("score"))
    )
    scores = for_skewed_join(
        urls.join(mean_scores, "url_no").select("url", "score"), "url"
    )
    keyed = rows.drop("score").select(F.struct("*").alias("row"), url.alias("url"))
    return keyed.join(scores, "url", "left").select("row.*", "score")


def _compute_log_ratios(
    ngrams: DataFrame, grams: DataFrame, max_order: int
) -> DataFrame:
    """Compute the rejected-to-accepted log-probability ``ratio`` of the last character of each highest-order ``gram``.

    Each order is interpolated with the next lower one, so the rows per join key are bounded by the alphabet size.
    """
    labels = {"accepted": ~F.col("rejected"), "rejected": F.col("rejected")}
    share_sums = {
        label: F.sum(F.when(condition, F.col("share")))
        for label, condition in labels.items()
    }
    shares = grams.groupBy("gram").agg(
        *(share_sums[label].alias(f"{label}_share") for label in labels)
    )
    contexts = grams.groupBy(_ngram_context().alias("context"))
    escapes = contexts.agg(
        *((1 - share_sums[label]).alias(f"{label}_escape") for label in labels)
    )

    terms = (
        ngrams.select(F.explode(_ngram_suffixes(max_order)).alias("gram"))
        .distinct()
        .join(shares, "gram", "left")
    )
    terms = checkpointed(
        terms.join(escapes, _ngram_context() == F.col("context"), "left").drop(
            "context"
        )
    )

    def interpolate(label: str) -> Column:
        return (
            F.zeroifnull(f"{label}_share")
            + F.coalesce(f"{label}_escape", F.lit(1.0)) * F.col(label)
        ).alias(label)

    order_terms = terms.where(F.length("gram") == 1).withColumns(
        dict.fromkeys(labels, F.lit(_UNIFORM_PROBABILITY))
    )
    for order in range(1, max_order + 1):
        lower_order = order_terms.select(
            F.col("gram").alias("ending"), *map(interpolate, labels)
        )
        higher_order = terms.where(F.length("gram") == order + 1).withColumn(
            "ending", F.substr("gram", F.lit(2))
        )
        order_terms = higher_order.join(lower_order, "ending")
    return order_terms.select(
        "gram", F.log(interpolate("rejected") / interpolate("accepted")).alias("ratio")
    )


def _build_markov_model(kept: pa.Table, max_order: int) -> MarkovModel:
    """Build a model from the retained n-grams. Each context's remaining probability mass is its backoff weight."""
    grams = kept["gram"].to_pylist()
    shares = kept["share"].to_numpy()
    orders = np.array([len(gram) - 1 for gram in grams], np.intp)
    codes = _code_points("".join(gram.rjust(max_order + 1) for gram in grams))
    positions = np.arange(max_order, len(codes), max_order + 1)
    context_hashes = np.stack(list(_iter_context_hashes(codes, positions, max_order)))[
        orders, np.arange(len(grams))
    ]

    keys = context_hashes * _HASH_BASE + codes[positions]
    contexts, context_indices = np.unique(context_hashes, return_inverse=True)
    escapes = 1 - np.bincount(context_indices, shares)
    return MarkovModel(
        _HashLookup(np.sort(keys), shares[np.argsort(keys)]),
        _HashLookup(contexts, escapes),
        max_order,
    )


def _code_points(text: str) -> np.ndarray:
    """Return the code points offset by one, so that no character's hash collides with the empty string's."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + 1


def _iter_context_hashes(
    codes: np.ndarray, positions: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the 0, 1, ... ``max_order`` characters preceding each position."""
    context_hashes = np.zeros(len(positions), np.uint64)
    yield context_hashes
    for order in range(max_order):
        context_hashes = context_hashes + codes[positions - order - 1] * pow(
            _HASH_BASE, order, 1 << 64
        )
        yield context_hashes


def _fit_logistic_curve(
    scores: np.ndarray, rejected: np.ndarray, accepted: np.ndarray
) -> tuple[float, float]:
    """Fit the logistic slope and intercept with Newton's method, given the per-class URL counts at each score.

    Platt's label smoothing keeps both coefficients finite when the classes are perfectly separable.
    """
    targets = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )
    counts, design, weights = (
        rejected + accepted,
        np.stack((scores, np.ones(len(scores))), axis=1),
        np.zeros(2),
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, design @ candidate) - targets @ design @ candidate
        )

    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - counts * probabilities))
        weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
    return float(weights[0]), float(weights[1])
