"""Mixing a corpus to target domain weights with soft membership.

A naive Bayes model, fitted on a table of labelled documents, gives every
document a probability for each domain. Rates per document are then fitted by
projected gradient descent so that the expected tokens of each domain match the
targets as closely as rates within the bounds allow. Everything runs as
DataFrame expressions; the driver only sees one number per domain and step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import saved

BUCKETS = 4096
FIT_ROWS = 10_000
EVIDENCE = 30.0  # words; a text's average evidence counts as that of so many


def tokens(text: Column) -> Column:
    """Words between spaces, tabs and line ends; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\r", "   "), " ")
    return F.filter(parts, lambda word: word != "")


def _features(text: Column) -> Column:
    """A bucket for the last two characters of each word."""
    return F.transform(tokens(text), lambda word: F.pmod(F.crc32(F.right(word, F.lit(2)).cast("binary")), F.lit(BUCKETS)).cast("int"))


def _constant(values: np.ndarray) -> Column:
    """A constant array, kept out of the plan's expression tree."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


@dataclass
class Mixture:
    """Fitted rates: a document's rate follows from its domain probabilities alone."""

    domains: list[str]
    weights: np.ndarray  # domain x bucket, relative to the first domain
    priors: np.ndarray
    start: float
    steps: np.ndarray  # step x domain
    bounds: tuple[float, float]

    def logits(self, features: Column) -> Column:
        """Evidence for each domain against the first."""
        def logit(k: int) -> Column:
            table = _constant(self.weights[k])
            total = F.aggregate(features, F.lit(0.0), lambda s, x: s + F.get(table, x))
            return F.lit(float(self.priors[k])) + total / F.greatest(F.size(features), F.lit(1)) * EVIDENCE

        return F.array(F.lit(0.0), *(logit(k) for k in range(1, len(self.domains))))

    def rate(self, probability: Column) -> Column:
        """The rate after all steps so far, projected onto the bounds after each."""
        if not len(self.steps):
            return F.lit(self.start)
        low, high = self.bounds
        steps = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in self.steps))
        return F.aggregate(steps, F.lit(self.start), lambda rate, step: F.least(F.greatest(
            rate - sum(probability[d] * step[d] for d in range(len(self.domains))), F.lit(low)), F.lit(high)))


def _softmax(logits: Column) -> Column:
    powers = F.transform(logits, lambda x: F.exp(x - F.array_max(logits)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda s, y: s + y))


def with_probabilities(docs: DataFrame, mixture: Mixture, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row``, with ``n_tokens`` and domain ``probability``."""
    found = docs.select(F.struct("*").alias("row"), _features(F.col(text_col)).alias("features"))
    found = found.select("row", F.size("features").cast("long").alias("n_tokens"),
                         mixture.logits(F.col("features")).alias("logits"))
    return found.select("row", "n_tokens", _softmax(F.col("logits")).alias("probability"))


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str, domain_col: str, most_rows: int) -> Mixture:
    """Domain model from at most ``most_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labelled.where(F.col(id_col).isNotNull() & F.col(domain_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(domain_col).cast("string")).alias("domain"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    words = known.select("id", "domain", F.explode_outer(_features(F.col("text"))).alias("bucket"))
    rows = words.groupBy("domain", "bucket").count().collect()  # at most one number a bucket and domain
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(sizes) or ["all"]
    counts = np.full((len(domains), BUCKETS), 0.5)
    for domain, bucket, count in rows:
        if bucket is not None:
            counts[domains.index(domain), bucket] += count
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    priors = np.log([sizes.get(d, 1) for d in domains])
    return Mixture(domains, logs - logs[0], priors - priors[0], 1.0, np.zeros((0, len(domains))), (0.0, float("inf")))


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                text_col: str = "text", domain_col: str = "domain", bounds: tuple[float, float] = (0.0, float("inf")),
                total: float | None = None, tolerance: float = 1e-3, most_steps: int = 60,
                most_rows: int = FIT_ROWS) -> tuple[Mixture, DataFrame]:
    """Fit document rates, and return them with the table ``(id, n_tokens, probability)``.

    ``targets`` gives each domain's share of the expected tokens; domains without
    one have share zero, and domains without a labelled document are left out.
    ``total`` is the wanted number of tokens as a multiple of those at hand;
    without it, it is the smallest for which no domain must shrink. Fitting ends
    when no rate would move by ``tolerance``. Null texts have no tokens.
    """
    mixture = fit_domains(docs, labelled, id_col, text_col, domain_col, most_rows)
    mixture.bounds = bounds
    scored = saved(with_probabilities(docs.select(id_col, text_col), mixture, text_col)
                   .select(F.col(f"row.{id_col}").alias(id_col), "n_tokens", "probability"), "domains")
    count = range(len(mixture.domains))
    p, n = F.col("probability"), F.col("n_tokens")
    first = scored.agg(*(F.sum(n * p[i] * p[j]) for i in count for j in count), *(F.sum(n * p[i]) for i in count)).first()
    gram = np.array([x or 0.0 for x in first[:len(count) ** 2]]).reshape(len(count), -1)
    now = np.array([x or 0.0 for x in first[len(count) ** 2:]])
    share = np.array([targets.get(d, 0.0) for d in mixture.domains])
    if not now.sum() or not share.sum():
        return mixture, scored
    share = share / share.sum()
    size = now.sum() * total if total else max(now[i] / share[i] for i in count if share[i])
    # Scaling domains to equal curvature keeps small domains from slowing the descent.
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1e-9))
    pace = 1 / np.linalg.eigvalsh(gram * scale[:, None] * scale)[-1]
    for _ in range(most_steps):
        step = pace * scale ** 2 * (now - share * size)
        if np.abs(step).max() < tolerance:
            break
        mixture.steps = np.vstack([mixture.steps, step])
        rate = mixture.rate(p)
        now = np.array(scored.select("probability", (n * rate).alias("kept")).agg(
            *(F.sum(F.col("kept") * p[i]) for i in count)).first(), dtype=float)
    return mixture, scored


def mix(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated by its rate; a hash of the id rounds it up or down."""
    rated = with_probabilities(docs, mixture, text_col)
    chance = F.pmod(F.xxhash64(F.col("row")[id_col], F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(mixture.rate(F.col("probability")) + chance).cast("int")
    return rated.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
