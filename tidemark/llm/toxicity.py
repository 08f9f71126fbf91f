"""Toxicity classifier over averaged subword embeddings, with a linear softmax on top.

A word is the mean of the embeddings of its character n-grams, a passage of 32 words the mean of its
words, and a document is as toxic as its most toxic passage, so that a long text does not dilute an insult.
Embeddings and softmax are learned together in NumPy on a bounded sample; misspellings that the sample
lacks still share most of their n-grams with words it has.  All documents are then scored whole on
the executors, where the model is one number per n-gram bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.text_arrays import FOLDED_CODES, TextSlice, per_document, run_hashes, text_slices

#: Largest number of labelled documents of each class, and their largest size, that the model learns from.
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 16_000
BUCKETS = 1 << 18
DIMENSIONS = 4
NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 32
#: Steps of the first fit, where every passage of a toxic document counts as toxic, and of the second,
#: where only those do that the first one found toxic, or the worst one of a document.
EPOCHS = (15, 25)
STEP = 0.05
DAMPING = 0.1
START_BIAS = -4.0
START_SLOPE = 3.0
SMOOTHING = 3.0

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_EDGE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WordBags:
    """Documents as bags of distinct words, words as bags of n-gram buckets."""

    word: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray
    first: np.ndarray


def word_bags(part: TextSlice) -> WordBags:
    """Letter runs of each document, without regard to A-Z case; ``word`` numbers them in ``buckets``."""
    starts, ends = part.runs(_IS_LETTER[part.data])
    codes = FOLDED_CODES[part.data]
    hashes, sample, word = np.unique(run_hashes(codes, starts, ends), return_index=True, return_inverse=True)
    # The distinct words side by side, each between two edge marks.
    starts, sizes = starts[sample], ends[sample] - starts[sample]
    first = np.cumsum(sizes + 2) - sizes - 2
    letters = np.full(int((sizes + 2).sum()), _EDGE, dtype=np.uint64)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters[np.repeat(first + 1, sizes) + within] = codes[np.repeat(starts, sizes) + within]
    owner = np.repeat(np.arange(len(sizes)), sizes + 2)
    last = np.repeat(first + sizes + 2, sizes + 2)
    at = np.arange(len(letters))
    grams, owners = [hashes], [np.arange(len(sizes))]
    for n in NGRAMS:
        begin = at[at + n <= last]
        grams.append(run_hashes(letters, begin, begin + n))
        owners.append(owner[begin])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return WordBags(word, part.bounds(part.runs(_IS_LETTER[part.data])[0]),
                    (np.concatenate(grams)[order] % np.uint64(BUCKETS)).astype(np.int64),
                    np.searchsorted(owner[order], np.arange(len(sizes) + 1)))


def _means(values: np.ndarray, first: np.ndarray, least: int = 1) -> np.ndarray:
    """Mean of ``values`` between consecutive bounds, filled up with zeros to ``least`` values."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first]) / np.maximum(np.diff(first), least)


def _passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds of consecutive passages, and the index of each document's first passage."""
    words = np.diff(bounds)
    n = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], n)
    starts = np.repeat(bounds[:-1], n) + within * np.repeat(words, n) // np.repeat(n, n)
    return np.append(starts, bounds[-1]), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class ToxicityModel:
    """Log-odds of each n-gram bucket, and of a text without words."""

    weights: np.ndarray
    bias: float

    def passage_odds(self, bags: WordBags) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each passage, and the index of each document's first one."""
        words = _means(self.weights[bags.buckets].astype(np.float64), bags.first)
        bounds, first = _passages(bags.bounds)
        return _means(words[bags.word], bounds, PASSAGE_WORDS) + self.bias, first

    def score(self, part: TextSlice) -> np.ndarray:
        """Probability of each document of the slice to be toxic."""
        odds, first = self.passage_odds(word_bags(part))
        return _sigmoid(np.maximum.reduceat(odds, first[:-1]))


def _fit_passages(bags: WordBags, bounds: np.ndarray, known: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
                  evidence: np.ndarray, epochs: int, seed: int) -> ToxicityModel:
    """Full-batch descent on the weighted log loss of passages, over embeddings and softmax together.

    ``known`` flags the words to learn from, ``evidence`` is where the first embedding dimension starts.  Steps are scaled as in Adam but damped, so that rare n-grams,
    whose slopes are small and which fit by chance, hardly move.
    """
    rng = np.random.default_rng(seed)
    grams = np.diff(bags.first)
    in_word = np.repeat(np.arange(len(grams)), grams)
    used, bucket = np.unique(bags.buckets[known[in_word]], return_inverse=True)
    in_word = in_word[known[in_word]]
    per_gram = 1 / grams[in_word]
    passage = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    share = (1 / np.maximum(np.diff(bounds), PASSAGE_WORDS))[passage]
    learned = known[bags.word] & (weight[passage] > 0)
    passage, share, word = passage[learned], share[learned], bags.word[learned]

    def summed(index: np.ndarray, values: np.ndarray, at: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """For each dimension the weighted values at ``at``, summed by ``index``."""
        return np.stack([np.bincount(index, row[at] * weights, n) for row in values])

    state = [rng.normal(0, 0.01, (DIMENSIONS, len(used))), rng.normal(0, 0.1, DIMENSIONS), np.array([START_BIAS])]
    state[0][0], state[1][0] = evidence[used], START_SLOPE
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    for step in range(1, epochs + 1):
        embedding, softmax, bias = state
        words = summed(in_word, embedding, bucket, per_gram, len(grams))
        means = summed(passage, words, word, share, len(toxic)) * PASSAGE_WORDS
        error = (_sigmoid(softmax @ means + bias) - toxic) * weight
        back = softmax[:, None] * np.bincount(word, error[passage] * share * PASSAGE_WORDS, len(grams))
        slopes = [summed(bucket, back, in_word, per_gram, len(used)), means @ error, np.array([error.sum()])]
        for x, slope, (mean, square) in zip(state, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            size = np.sqrt(square / (1 - 0.99**step))
            x -= STEP * (mean / (1 - 0.9**step)) / (size + DAMPING * size.max() + 1e-12)
    embedding, softmax, bias = state
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = PASSAGE_WORDS * (softmax @ embedding)
    return ToxicityModel(weights, float(bias[0]))


def _calibrated(model: ToxicityModel, odds: np.ndarray, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Stretch and shift the log-odds so that they hold for documents when a share of ``prior`` is toxic."""
    weight = np.where(toxic == 1, prior / toxic.sum(), (1 - prior) / (1 - toxic).sum())
    x = np.stack([odds, np.ones(len(odds))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(line @ x)
        slope = x @ ((p - toxic) * weight) + 1e-4 * (line - [1, 0])
        line = line - np.linalg.solve((x * weight * np.maximum(p * (1 - p), 1e-3)) @ x.T + 1e-4 * np.eye(2), slope)
    stretch = max(line[0], 1e-3)
    return ToxicityModel((model.weights * stretch).astype(np.float32), float(model.bias * stretch + line[1]))


def fit(texts: pa.Array, toxic: np.ndarray, prior: float = 0.5, seed: int = 5) -> ToxicityModel:
    """Learn from whole documents of which only the document's label is known.

    ``prior`` is the share of toxic documents where the model will be used.
    Without documents of both classes the model gives every text the share of toxic ones (0.5 without any).
    """
    if len(set(toxic.tolist())) < 2:
        share = float(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 0.5
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))))
    (part,) = text_slices(texts, 1 << 62, len(texts))
    bags = word_bags(part)
    doc = np.repeat(np.arange(len(part)), np.diff(bags.bounds))
    # A word of a single document says nothing about others; its n-grams do where other words share them.
    pairs = np.unique(bags.word * len(part) + doc)
    found_in = [np.bincount(pairs[toxic[pairs % len(part)] == k] // len(part), minlength=len(bags.first) - 1) for k in (0, 1)]
    known = found_in[0] + found_in[1] > 1
    # Smoothed log ratio of the toxic and the clean documents that hold an n-gram, from which training starts.
    grams = np.diff(bags.first)
    clean, bad = (np.bincount(bags.buckets, np.repeat(n, grams), BUCKETS) for n in found_in)
    evidence = np.log((bad / bad.sum() * clean.sum() + SMOOTHING) / (clean + SMOOTHING))
    bounds, first = _passages(bags.bounds)
    owner = np.repeat(np.arange(len(part)), np.diff(first))
    target = toxic[owner]
    counted = np.ones(len(owner), dtype=bool)
    for epochs in EPOCHS:
        weight = counted * np.where(target == 1, 0.5 / max((counted & (target == 1)).sum(), 1), 0.5 / max((target == 0).sum(), 1))
        model = _fit_passages(bags, bounds, known, target, weight, evidence, epochs, seed)
        odds, _ = model.passage_odds(bags)
        worst = np.repeat(np.maximum.reduceat(odds, first[:-1]), np.diff(first))
        counted = (target == 0) | (odds > 0) | (odds == worst)
    return _calibrated(model, np.maximum.reduceat(odds, first[:-1]), toxic, prior)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the model on up to ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Rows without text, label or id teach nothing; documents over ``SAMPLE_CHARS`` characters are left to scoring.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    chosen = [known.where(F.col("toxic") == toxic).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(2 * per_class)
              for toxic in (0, 1)]
    sample = [rows.join(F.broadcast(ids), "id").orderBy(F.xxhash64("id"), "id").limit(per_class) for ids in chosen]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.select(["text", "toxic"]) for batch in batches]
        if parts:
            table = pa.Table.from_batches(parts)
            model = fit(table["text"], table["toxic"].to_numpy().astype(np.int64), prior)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # The sample is bounded, so one task holds it; the driver gets the finished model only.
    found = sample[0].union(sample[1]).coalesce(1).mapInArrow(train, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(found["weights"], dtype=np.float32), found["bias"]) if found else fit(pa.array([], pa.string()), np.zeros(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, a probability (an existing column of that name is replaced).

    Null, empty and wordless texts get the model's score of no evidence.  Whole texts are scored.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part) for part in text_slices(batch.column(batch.schema.get_field_index("_scored")))]
            rest = batch.drop_columns(["_scored"])
            yield rest.append_column("toxicity", pa.array(np.concatenate(scores or [np.zeros(0)])))

    return docs.withColumn("_scored", F.col(text_column)).mapInArrow(scored, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
