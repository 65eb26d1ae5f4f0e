"""Resample a corpus to target domain weights using soft (probabilistic) domain assignments.

Uses only built-in Spark functions; no Python runs on the executors.
"""

import itertools
import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from lagline.functions.arrays import argmax, array_sum
from lagline.functions.draws import Draws
from lagline.llm.documents import deduplicate_by_id, text_or_empty
from lagline.session import shuffle_partitions
from lagline.workspace import materialize, releases_scratch

log = logging.getLogger("lagline")

# Number of hashed word features. Together with MAX_DOMAINS, this caps the broadcast model at 64 MB.
NUM_FEATURES = 2**16
MAX_DOMAINS = 128
_STEPS_PER_CHECKPOINT = 10
_COPIES_PER_LOT = 256


class DomainModel(NamedTuple):
    """Multinomial naive Bayes model. ``weights`` holds each ``feature``'s log-likelihood ``w<i>`` per domain.

    ``trust`` is the weight given to a document's existing label in ``column`` when computing its posteriors.
    """

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    column: str
    trust: float


def fit_domain_model(
    labelled_df: DataFrame,
    domain_column: str,
    smoothing: float = 0.5,
    trust: float = 0.0,
) -> DomainModel:
    """Train a domain classifier on all words of every row that has both a ``text`` and a domain label.

    By default the model classifies documents by text alone. Mixing domains with similar text, such as two crawls of
    the same sites, requires a positive ``trust`` (at most 1) in the labels in ``domain_column``.
    """
    if not 0 <= trust <= 1:
        raise ValueError(f"Trust must lie between 0 and 1, got {trust}")
    domain = col(domain_column).cast("string")
    words = labelled_df.where(domain.isNotNull()).select(
        domain.alias("domain"), _words().alias("word")
    )
    counts = materialize(
        words.where("word != ''")
        .groupBy("domain", _hashed_word_feature().alias("feature"))
        .count()
    )
    totals = dict(
        counts.groupBy("domain")
        .sum("count")
        .orderBy("domain")
        .limit(MAX_DOMAINS + 1)
        .collect()
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"{domain_column} has more than {MAX_DOMAINS} values")
    term_counts = {
        name: F.sum(when(col("domain") == name, col("count")).otherwise(0))
        for name in totals
    }
    likelihoods = [
        (term_counts[name] + smoothing) / (total + smoothing * NUM_FEATURES)
        for name, total in totals.items()
    ]
    weights = [
        F.log(likelihood).alias(f"w{i}") for i, likelihood in enumerate(likelihoods)
    ]
    log_priors = [math.log(total / sum(totals.values())) for total in totals.values()]
    feature_weights = counts.groupBy("feature").agg(
        count("*").alias("domains"), *weights
    )
    return DomainModel(list(totals), log_priors, feature_weights, domain_column, trust)


def domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (word count) and ``posteriors`` (in ``model.domains`` order) per document.

    Words are not independent, so the joint log-likelihood is divided by the square root of the word count. This keeps
    the assignment of short or mixed texts soft. A text with no known words falls back to the domain priors.
    If the domain label is null or unseen in training, only the text is used, regardless of ``model.trust``.
    """
    label = col(model.column) if model.trust else lit(None)
    label_idx = array_position(_domain_names(model), label.cast("string")) - 1
    words = (
        deduplicate_by_id(documents)
        .select("doc_id", label_idx.alias("recorded"), "text")
        .withColumn("word", _words())
    )
    features = words.select(
        "doc_id",
        "recorded",
        when(col("word") != "", _hashed_word_feature()).alias("feature"),
    )
    log_likelihoods = [
        F.sum(coalesce(f"w{i}", lit(0.0))).alias(f"w{i}")
        for i in range(len(model.domains))
    ]
    weights_by_doc = features.join(broadcast(model.weights), "feature", "left").groupBy(
        "doc_id", "recorded"
    )
    temperature = sqrt(greatest("n_tokens", lit(1)))
    logits = _double_array(
        [col(f"w{i}") / temperature + prior for i, prior in enumerate(model.log_priors)]
    )
    trust = when(col("recorded") >= 0, model.trust).otherwise(0.0)

    def compute_posterior(odds: Column, i: Column) -> Column:
        return (1 - trust) * odds / col("total") + when(
            i == col("recorded"), trust
        ).otherwise(0.0)

    return (
        weights_by_doc.agg(count("feature").alias("n_tokens"), *log_likelihoods)
        .select("doc_id", "n_tokens", "recorded", logits.alias("logits"))
        .selectExpr("*", "transform(logits, x -> exp(x - array_max(logits))) AS odds")
        .selectExpr("*", "aggregate(odds, 0D, (sum, x) -> sum + x) AS total")
        .select(
            "doc_id",
            "n_tokens",
            transform("odds", compute_posterior).alias("posteriors"),
        )
    )


class SamplingRates(NamedTuple):
    """The ``rows`` with their fitted ``rate``, plus the expected and target token counts per domain."""

    rows: DataFrame
    totals: np.ndarray
    targets: np.ndarray


def fit_sampling_rates(
    posteriors_df: DataFrame,
    target_weights: Sequence[float],
    budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 2000,
) -> SamplingRates:
    """Fit a nonnegative sampling ``rate`` per row of ``n_tokens`` and ``posteriors`` by projected gradient descent.

    A domain's expected total is ``sum(rate * n_tokens * posterior)``. The loss is the squared error between each total
    and its share of ``budget`` (default: all tokens), divided by the domain size. Gradients are normalised per token,
    which makes 1 a safe step size, and momentum uses adaptive restart (O'Donoghue and Candes, 2015). Rates are
    initialised uniformly, and each step runs one aggregation that collects one value per domain.

    Converges when every total is within ``tolerance`` of its target. If that is infeasible with rates up to
    ``max_rate``, logs a warning and returns the least-squares solution once a step without momentum reduces the loss
    by less than that fraction. Raises ``ArithmeticError`` if neither happens within ``max_steps`` steps. Rows without
    tokens get rate 0.
    """
    has_tokens = (col("n_tokens") > 0).cast("double")
    sizes = _domain_totals(
        posteriors_df.withColumn("rate", has_tokens), len(target_weights)
    )
    if not sizes.sum():
        return SamplingRates(posteriors_df.withColumn("rate", has_tokens), sizes, sizes)
    budget = sizes.sum() if budget is None else budget
    targets = budget * np.array(target_weights) / sum(target_weights)
    init_rate = float(min(budget / sizes.sum(), max_rate))
    inv_sizes = np.divide(1, sizes, out=np.zeros(len(sizes)), where=sizes > 0)
    rates = checkpoint = posteriors_df.withColumns(
        dict.fromkeys(["rate", "previous"], has_tokens * init_rate)
    )
    totals = sizes * init_rate
    prev_totals = sizes * init_rate
    steps = []
    steps_since_restart = 0
    for iteration in itertools.count():
        if (
            abs(totals - targets) <= tolerance * np.where(targets > 0, targets, budget)
        ).all():
            break
        if iteration == max_steps:
            raise ArithmeticError(
                f"After {iteration} steps the mix has {totals.round()} tokens for {targets.round()}"
            )
        if len(steps) == _STEPS_PER_CHECKPOINT:
            checkpoint, steps = materialize(rates), []
        momentum = steps_since_restart / (steps_since_restart + 3)
        steps.append(
            (
                momentum,
                (totals + momentum * (totals - prev_totals) - targets) * inv_sizes,
            )
        )
        rates = checkpoint.select(
            *posteriors_df.columns,
            inline(array(_apply_gradient_steps(steps, max_rate))),
        )
        prev_totals = totals
        totals = _domain_totals(rates, len(target_weights))
        improved = (
            inv_sizes @ (totals - targets) ** 2
            < (1 - tolerance) * inv_sizes @ (prev_totals - targets) ** 2
        )
        if not (improved or steps_since_restart):
            log.warning(
                "The nearest possible mix has %s tokens for %s",
                totals.round(),
                targets.round(),
            )
            break
        steps_since_restart = steps_since_restart + 1 if improved else 0
    return SamplingRates(rates.drop("previous"), totals, targets)


@releases_scratch
def mix_domains(
    documents: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float] | None = None,
    budget: float | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates so that the expected token totals per domain match ``targets``.

    ``targets`` maps domains to relative weights (default: uniform); omitted domains get weight 0. Returns one row per
    document with ``doc_id``, ``n_tokens``, ``domain`` (the most likely, ties broken by name), ``posteriors``, ``rate``
    (see :func:`fit_sampling_rates`), ``copies`` (the rate stochastically rounded, keyed on the id), and that domain's
    ``expected_tokens`` and ``target_tokens``, which differ only if the targets are infeasible.

    Texts that are null or have no words get rate 0; if the model has no domains, all others get 1. Rows with a null
    id are dropped, and duplicate ids keep the text that sorts last. Reading a text takes about 100 bytes of task
    memory per word.
    """
    targets = dict.fromkeys(model.domains, 1.0) if targets is None else targets
    if unknown := set(targets) - set(model.domains):
        raise ValueError(f"The model has no examples of {', '.join(sorted(unknown))}")
    target_weights = [targets.get(name, 0.0) for name in model.domains]
    if target_weights and (min(target_weights) < 0 or not sum(target_weights)):
        raise ValueError(
            "Target weights must not be negative, and one must be positive"
        )
    fitted = fit_sampling_rates(
        materialize(domain_posteriors(documents, model)),
        target_weights,
        budget,
        max_rate,
    )
    domain_idx = argmax("posteriors")
    # Round away floating-point noise in the totals, which depends on task completion order.
    rate = F.round("rate", 9)
    return fitted.rows.select(
        "doc_id",
        "n_tokens",
        get(_domain_names(model), domain_idx).alias("domain"),
        "posteriors",
        rate.alias("rate"),
        floor(rate + Draws(seed, "doc_id").uniform()).alias("copies"),
        get(_double_array(fitted.totals.round(2)), domain_idx).alias("expected_tokens"),
        get(_double_array(fitted.targets.round(2)), domain_idx).alias("target_tokens"),
    )


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document according to ``copies`` in ``mix``, preserving all its columns.

    Documents from a rare domain may be heavily upsampled, so large copy counts are split across tasks to avoid skew.
    """
    rows = deduplicate_by_id(documents).select("doc_id", struct("*").alias("row"))
    sampled = rows.join(mix.where("copies > 0").select("doc_id", "copies"), "doc_id")
    batches = sampled.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(_COPIES_PER_LOT)))
    )
    if not mix.where(col("copies") > _COPIES_PER_LOT).isEmpty():
        batches = batches.repartition(
            shuffle_partitions(documents.sparkSession), "doc_id", "first"
        )
    copy_indices = sequence(
        "first", least("copies", col("first") + _COPIES_PER_LOT - 1)
    )
    return batches.select("row", explode(copy_indices)).select("row.*")


def _domain_names(model: DomainModel) -> Column:
    return array(*map(lit, model.domains)).cast("array<string>")


def _words() -> Column:
    """Explode the text into one row per word, including empty ones. Splitting on one literal character avoids a regex."""
    text = text_or_empty()
    rare_whitespace = "\t\v\f\r"
    has_rare_whitespace = greatest(*map(text.contains, rare_whitespace))
    normalised = when(
        has_rare_whitespace,
        translate(text, rare_whitespace, " " * len(rare_whitespace)),
    ).otherwise(text)
    return explode_outer(split(replace(normalised, lit("\n"), lit(" ")), " "))


def _hashed_word_feature() -> Column:
    return pmod(F.hash("word"), lit(NUM_FEATURES))


def _double_array(values: Sequence[Column | float]) -> Column:
    return array(*map(lit, values)).cast("array<double>")


def _domain_totals(rates: DataFrame, n_domains: int) -> np.ndarray:
    tokens = col("rate") * col("n_tokens")
    totals = rates.agg(
        _double_array([F.sum(tokens * col("posteriors")[i]) for i in range(n_domains)])
    ).first()[0]
    return np.array([total or 0.0 for total in totals])


def _apply_gradient_steps(
    steps: list[tuple[float, np.ndarray]], max_rate: float
) -> Column:
    """Return a row's ``rate`` and ``previous`` rate after ``steps``, given as (momentum, relative excess per domain)."""

    def apply_step(acc: Column, step: Column) -> Column:
        gradient = array_sum(
            zip_with(
                "posteriors",
                step["excess"],
                lambda posterior, excess: posterior * excess,
            )
        )
        updated = (
            acc["rate"] + step["momentum"] * (acc["rate"] - acc["previous"]) - gradient
        )
        projected = least(
            greatest(updated, lit(0.0)),
            when(col("n_tokens") > 0, max_rate).otherwise(0.0),
        )
        return struct(projected.alias("rate"), acc["rate"].alias("previous"))

    step_cols = [
        struct(lit(beta).alias("momentum"), _double_array(excess).alias("excess"))
        for beta, excess in steps
    ]
    return aggregate(array(*step_cols), struct("rate", "previous"), apply_step)
