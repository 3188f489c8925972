"""Toxicity of documents by multiple-instance learning.

Only documents are labelled, yet a few sentences make a document toxic. Each
sentence gets a probability from its words, and a document is toxic unless all
its sentences are harmless (noisy-or). The base probability counts once a
document and a sentence only adds what its words raise above it, so length alone
makes no text toxic. Fitting that document probability to the labels teaches the
sentence scores, which then also point out the sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import with_fields
from riboframe.llm.words import Words, slices

BUCKETS = 1 << 20
FIT_ROWS = 8000
FIT_WORDS = 8_000_000
PREFIXES = (None, 4, 5)  # whole words and their first bytes, for inflected forms
Document = tuple[np.ndarray, np.ndarray]  # buckets of each word, first word of each sentence
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalnum())


def sentence_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Feature buckets per word, the first word of each sentence, the first sentence of each text."""
    words = Words(texts, fold_case=True, separators=NO_LETTERS)
    ends = np.zeros(256, np.int32)
    ends[list(b".!?\n")] = 1
    passed = np.concatenate([[0], np.cumsum(ends[words.data], dtype=np.int64)])
    begins = np.ones(len(words.starts), bool)
    begins[1:] = passed[words.starts[1:]] > passed[words.ends[:-1]]
    begins[words.first[:-1][words.counts() > 0]] = True
    features = np.stack([(words.prefix_hashes(p) >> np.uint64(44)).astype(np.int32) for p in PREFIXES], 1)
    sentences = np.flatnonzero(begins)
    return features, sentences, np.searchsorted(sentences, words.first), words


def harmless(logits: np.ndarray, bias: float, row: np.ndarray, rows: int) -> np.ndarray:
    """Logarithm of the probability that a document is harmless, from the logits of its sentences."""
    base = np.logaddexp(0.0, bias)
    return -base - np.bincount(row, np.maximum(np.logaddexp(0.0, logits) - base, 0), rows)


def telling(documents: list[Document], labels: np.ndarray) -> np.ndarray:
    """Buckets that occur in more toxic documents than chance would have it.

    The bound on the divergence from the base rate allows for the number of
    buckets, so that hardly any bucket passes by chance.
    """
    base = labels.mean()
    counts, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for (features, _), label in zip(documents, labels):
        for column in features.T:
            seen = np.unique(column)
            counts[seen] += 1
            toxic[seen] += label
    share = toxic / np.maximum(counts, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        divergence = (np.nan_to_num(share * np.log(share / base))
                      + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - base))))
    return np.flatnonzero((share > base) & (counts * divergence >= np.log(max(2, np.count_nonzero(counts)))))


def fit(documents: list[Document], labels: np.ndarray, epochs: int = 200, rate: float = 0.3) -> np.ndarray:
    """Weights of all buckets, and the bias as the last entry.

    Buckets without a significant link to the labels stay at zero: they would
    only memorise the sample. Most words hold no other, so ``documents`` are let go
    one by one as their telling words are noted.
    """
    known = telling(documents, labels)
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    rows = len(documents)
    row = np.repeat(np.arange(rows), [len(sentences) for _, sentences in documents])
    places, columns, passed = [], [], 0
    for i in range(rows):
        features, sentences = documents[i]
        documents[i] = None
        found = place[features]
        word, k = np.nonzero(found >= 0)
        places.append(np.searchsorted(sentences, word, "right") - 1 + passed)
        columns.append(found[word, k])
        passed += len(sentences)
    at, column = np.concatenate(places), np.concatenate(columns)
    weights, bias = np.zeros(len(known)), -7.0
    total, bias_total = np.full(len(known), 1e-8), 1e-8
    for _ in range(epochs):
        logits = bias + np.bincount(at, weights[column], len(row))
        none = harmless(logits, bias, row, rows)
        odds = np.exp(none) / np.maximum(-np.expm1(none), 1e-12)
        gain = np.where(labels > 0, odds, -1.0)
        base = 1 / (1 + np.exp(-bias))
        chance = np.where(logits >= bias, 1 / (1 + np.exp(-np.clip(logits, -30, 30))), 0)
        pull = gain[row] * chance
        step = np.bincount(column, pull[at], len(known)) - 1e-2 * weights
        total += step ** 2
        weights += rate * step / np.sqrt(total)
        bias_step = base * gain.sum() + (gain[row] * np.where(chance > 0, chance - base, 0)).sum()
        bias_total += bias_step ** 2
        bias += rate * bias_step / np.sqrt(bias_total)
    out = np.zeros(BUCKETS + 1, np.float32)
    out[known], out[-1] = weights, bias
    return out


def _fit_sample(most_words: int):
    """Fit on the rows of one partition, and return the weights as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, labels, total = [], [], 0
        for batch in slices(batches, "text", 1 << 20):
            features, sentences, first, words = sentence_features(batch.column("text"))
            for i, label in enumerate(batch.column("label").to_pylist()):
                low, high = words.first[i], words.first[i + 1]
                if low < high and total + high - low <= most_words:
                    documents.append((features[low:high].copy(), sentences[first[i]:first[i + 1]] - low))
                    labels.append(label)
                    total += high - low
        labels = np.array(labels)
        if len(labels) and labels.min() < labels.max():
            weights = fit(documents, labels)
        else:
            weights = np.zeros(BUCKETS + 1, np.float32)
            weights[-1] = 4.0 if len(labels) and labels[0] > 0 else -4.0
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    return run


def fit_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most_rows: int = FIT_ROWS, most_words: int = FIT_WORDS) -> np.ndarray:
    """Fit sentence weights on at most ``most_rows`` labelled documents with ``most_words`` words in all.

    One task fits this bounded sample. Documents are chosen and ordered by a hash of their id;
    one that would exceed the words is left out, so the model does not depend on how the table is
    stored. Of repeated labels the higher counts; repeated documents are all used. Null labels, ids
    and texts are not used. Without a positive or a negative example the weights are zero and
    the bias is the base rate's.
    """
    chosen = (labelled.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    source = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = source.join(F.broadcast(chosen), "id").repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text")
    fitted = sample.select("label", "text").mapInArrow(_fit_sample(most_words), "weights binary").first()
    if fitted is None:
        return np.append(np.zeros(BUCKETS, np.float32), np.float32(-4.0))
    return np.frombuffer(fitted["weights"], np.float32)


def _score(model, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in slices(batches, "text", 1 << 20):
            features, sentences, first, words = sentence_features(batch.column("text"))
            scores, offending = np.full(batch.num_rows, 1 / (1 + np.exp(-float(weights[-1])))), [[] for _ in range(batch.num_rows)]
            if len(sentences):
                each = sum(weights[features[:, k]] for k in range(features.shape[1])).astype(np.float64)
                logits = float(weights[-1]) + np.add.reduceat(each, sentences)
                row = np.repeat(np.arange(batch.num_rows), np.diff(first))
                none = harmless(logits, float(weights[-1]), row, batch.num_rows)
                full = np.diff(first) > 0
                scores[full] = -np.expm1(none[full])
                last = np.append(sentences[1:], len(features)) - 1
                for k in np.flatnonzero((logits > 0) & (scores[row] >= least)):
                    text = words.data[words.starts[sentences[k]]:words.ends[last[k]]].tobytes()
                    offending[row[k]].append(text.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.clip(scores, 0, 1)), pa.array(offending, pa.list_(pa.string()))],
                [*batch.schema.names, "score", "sentences"])

    return run


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` as a struct column ``row``, with ``score`` and the offending ``sentences``.

    ``score`` lies between 0 and 1; texts that are null or hold no word get the
    score of a sentence without any known word. ``sentences`` is filled for
    documents that score ``least`` or more.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    source = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = with_fields(source, "score double, sentences array<string>")
    return source.mapInArrow(_score(model, least), schema).select("row", "score", "sentences")
