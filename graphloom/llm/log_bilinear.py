"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a word's class from the two classes before it: every class has
a vector, each position a matrix, and their products give the logit of each
next class.  Frequent words are classes of their own; the others share one by
their last letters, inside which a word gets its smoothed share of all training tokens.
Tasks train on their own texts from a common start and their models are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import map_texts, pieces
from graphloom.llm.language import fold
from graphloom.llm.words import WHITE_SPACE, KeyTable, Words, mix, split_words
from graphloom.session import materialize

TEXT_END = np.uint64(0x5EED0E0DDEAD5EED)  # key of the token that closes every text
FREQUENT = 1 << 18  # words whose counts every task holds; the others' are joined
OWN, SHARED = 768, 256  # classes of one word, and of words with like endings
SIZE, NOISE, BATCH, RATE = 24, 96, 8192, 0.01


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and shared class of every token, and each text's first token; words, then one end."""
    words: Words = split_words(texts, WHITE_SPACE, lower=True)
    first = words.first + np.arange(len(words.first))
    keys = np.full(first[-1], TEXT_END, np.uint64)
    shared = np.zeros(first[-1], np.int64)
    place = np.ones(first[-1], bool)
    place[first[1:] - 1] = False
    ending = np.zeros(len(words), np.uint64)
    for k in range(1, 4):
        letter = words.data[np.maximum(words.end - k, 0)].astype(np.uint64) if len(words) else ending
        ending = ending * np.uint64(257) + np.where(words.end - k >= words.start, letter, 0).astype(np.uint64)
    keys[place] = words.hashes()
    shared[place] = (mix(ending) % np.uint64(SHARED)).astype(np.int64)
    return keys, shared, first


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``key``, its shared class and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in pieces(batch, 0, 8 << 20)):
            keys, shared, _ = tokens(part.column(0))
            key, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(shared[at].astype(np.int32)),
                                              pa.array(n)], names=["key", "shared", "n"])

    parts = docs.select("text").mapInArrow(count, "key bigint, shared int, n bigint")
    return parts.groupBy("key", "shared").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the smoothed size of each shared class."""

    table: KeyTable
    counts: np.ndarray
    totals: np.ndarray  # of shared classes: tokens + words + 1 for all unseen words of the class
    class_counts: np.ndarray
    n_tokens: int
    n_words: int

    def look_up(self, keys: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its row among the frequent words (-1: not one of them)."""
        row = self.table.find(keys)
        return np.where((row >= 0) & (row < OWN), row, OWN + shared), row


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    keys, n = top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy()
    table = KeyTable()
    table.add(keys)
    groups = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    totals = np.zeros(SHARED, np.int64)
    totals[groups["shared"]] = groups["n"] + groups["words"]
    np.subtract.at(totals, top.column("shared").to_numpy()[:OWN], n[:OWN] + 1)
    own = np.zeros(OWN, np.int64)
    own[:min(OWN, len(n))] = n[:OWN]
    return Vocabulary(table, n, totals + 1, np.concatenate([own, totals]) + 1, int(groups["n"].sum()),
                      int(groups["words"].sum()))


def contexts(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token and the one before that; an end stands before each text."""
    end = classes[first[1:] - 1][:1]
    before = np.concatenate([end, classes[:-1]])
    earlier = np.concatenate([end, before[:-1]])
    second = first[:-1] + 1
    earlier[second[second < len(classes)]] = end  # an end as well
    earlier[first[:-1]] = end
    return before, earlier


def start(vocabulary: Vocabulary, seed: int = 1) -> dict[str, np.ndarray]:
    """Small random vectors; the bias starts at each class's share, so training starts from word frequencies."""
    draw = np.random.default_rng(seed).standard_normal
    share = vocabulary.class_counts / vocabulary.class_counts.sum()
    return {k: v.astype(np.float32) for k, v in {
        "vectors": draw((OWN + SHARED, SIZE)) * 0.1, "next": draw((OWN + SHARED, SIZE)) * 0.1,
        "near": np.eye(SIZE) * 0.5, "far": np.eye(SIZE) * 0.5, "bias": np.log(share)}.items()}


def sums(index: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows added up by class."""
    return np.stack([np.bincount(index, rows[:, k], OWN + SHARED) for k in range(rows.shape[1])], axis=1)


def noise_gradient(model: dict[str, np.ndarray], near: np.ndarray, far: np.ndarray, target: np.ndarray,
                   noise: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of telling each true next class from ``noise``, classes drawn by their ``share``."""
    a, b, out = model["vectors"][near], model["vectors"][far], model["next"]
    guess = a @ model["near"] + b @ model["far"]
    level = model["bias"] - np.log(len(noise) * share)
    true = -1 / (1 + np.exp((guess * out[target]).sum(axis=1) + level[target]))
    false = 1 / (1 + np.exp(-(guess @ out[noise].T + level[noise])))
    true, false = true / len(target), false / len(target)
    up = true[:, None] * out[target] + false @ out[noise]
    return {"vectors": sums(near, up @ model["near"].T) + sums(far, up @ model["far"].T),
            "next": sums(target, true[:, None] * guess) + sums(noise, false.T @ guess),
            "near": a.T @ up, "far": b.T @ up,
            "bias": np.bincount(target, true, OWN + SHARED) + np.bincount(noise, false.sum(axis=0), OWN + SHARED)}


def train(docs: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """One pass over all texts: each task fits a copy of the model, and copies are averaged by their tokens."""
    held = docs.sparkSession.sparkContext.broadcast((vocabulary, start(vocabulary)))
    names = list(held.value[1])
    shapes = [held.value[1][k].shape for k in names]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = held.value
        model, seen = dict(model), 0
        share = (vocabulary.class_counts / vocabulary.class_counts.sum()).astype(np.float32)
        rng, square = np.random.default_rng(1), {k: np.full_like(v, 1e-8) for k, v in model.items()}
        for part in (part for batch in batches for part in pieces(batch, 0, 4 << 20)):
            keys, shared, first = tokens(part.column(0))
            target = vocabulary.look_up(keys, shared)[0]
            near, far = contexts(target, first)
            order = rng.permutation(len(target))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                noise = np.searchsorted(np.cumsum(share), rng.random(NOISE, np.float32) * 0.99999)
                for k, g in noise_gradient(model, near[rows], far[rows], target[rows], noise, share).items():
                    square[k] += g * g
                    model[k] = model[k] - (RATE * g / np.sqrt(square[k])).astype(np.float32)
            seen += len(target)
        if seen:
            yield packed(np.concatenate([model[k].reshape(-1) for k in names]), seen)

    def packed(values: np.ndarray, seen: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([values.astype("<f4").tobytes()]), pa.array([seen])],
                                          names=["model", "seen"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            total, seen = total + np.frombuffer(row["model"], "<f4").astype(float) * row["seen"], seen + row["seen"]
        if seen:
            yield packed(total / seen, seen)

    schema = "model binary, seen bigint"
    models = materialize(docs.select("text").mapInArrow(fit, schema), "language-models")
    rows = next(average(models.repartition(16).mapInArrow(average, schema).toArrow().to_batches()), None)
    if rows is None:
        return held.value[1]
    values, model = np.frombuffer(rows.column(0)[0].as_py(), "<f4"), {}
    for name, shape in zip(names, shapes):
        size = int(np.prod(shape))
        model[name], values = values[:size].reshape(shape), values[size:]
    return model


class ClassPredictor:
    """Normalised log10 probability of a class after any two others, from three small tables."""

    def __init__(self, model: dict[str, np.ndarray]):
        self.near = model["vectors"] @ model["near"] @ model["next"].T + model["bias"]
        self.far = model["vectors"] @ model["far"] @ model["next"].T
        top = self.near.max(), self.far.max()
        # Sum over classes of exp(near + far) for all pairs of contexts is one matrix product.
        sum_ = np.exp(self.near - top[0]).astype(np.float64) @ np.exp(self.far - top[1]).astype(np.float64).T
        self.norm = (np.log(sum_) + top[0] + top[1]).astype(np.float32)

    def score(self, target: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        return (self.near[near, target] + self.far[far, target] - self.norm[near, far]) / np.log(10)


PARTS = ("n_tokens bigint, n_known bigint, known_log double, score double, "
         "rare array<struct<key:bigint,times:bigint>>")


def score_texts(texts: pa.Array, vocabulary: Vocabulary, predictor: ClassPredictor) -> dict[str, pa.Array]:
    """Everything about each text but the counts of its rare words, which are listed."""
    keys, shared, first = tokens(texts)
    target, row = vocabulary.look_up(keys, shared)
    near, far = contexts(target, first) if len(keys) else (target, target)
    frequent, n = row >= 0, len(texts)
    count_log = np.where(frequent, np.log10(vocabulary.counts[row] + 1.0) if len(vocabulary.counts) else 0, 0)
    value = predictor.score(target, near, far).astype(np.float64)
    in_class = target >= OWN
    value[in_class] += count_log[in_class] - np.log10(vocabulary.totals)[target[in_class] - OWN]
    doc = np.repeat(np.arange(n), np.diff(first))
    rare = np.flatnonzero(~frequent)
    by = rare[np.lexsort((keys[rare], doc[rare]))]
    new = np.flatnonzero(np.concatenate([[True], (keys[by][1:] != keys[by][:-1]) | (doc[by][1:] != doc[by][:-1])])
                         ) if len(by) else by
    pairs = pa.StructArray.from_arrays([pa.array(keys[by][new].view(np.int64)), pa.array(np.diff(np.append(new, len(by))))],
                                       names=["key", "times"])
    ends = np.searchsorted(doc[by][new], np.arange(n + 1))
    return {"n_tokens": pa.array(np.diff(first)), "n_known": pa.array(np.bincount(doc, frequent, n).astype(np.int64)),
            "known_log": pa.array(np.bincount(doc, count_log, n)), "score": pa.array(np.bincount(doc, value, n)),
            "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)}


def score_documents(docs: DataFrame, training: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with n_tokens, n_known, train_tokens, base_score and score (log10) of every text.

    Learns from all texts of ``training``.  A null text counts as empty and holds its end alone; repeated
    rows are scored each.  Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    counts = materialize(count_tokens(training), "token-counts")
    vocabulary = learn_vocabulary(counts)
    model = train(training, vocabulary)
    held = spark.sparkContext.broadcast((vocabulary, ClassPredictor(model)))
    rows = map_texts(docs.withColumn("_row", F.monotonically_increasing_id()), "text",
                     lambda texts: score_texts(texts, *held.value), PARTS, [*keep, "_row"])
    rows = materialize(rows, "text-scores")
    rare = rows.select("_row", F.inline("rare")).join(counts.select("key", "n"), "key").groupBy("_row").agg(
        F.sum("times").alias("found"), F.sum(F.expr("times * log10(n + 1)")).alias("rare_log"))
    size = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))
    return rows.join(rare, "_row", "left").select(
        *keep, "n_tokens", F.expr("n_known + coalesce(found, 0)").alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        F.expr(f"known_log + coalesce(rare_log, 0) - n_tokens * {size!r}D").alias("base_score"),
        F.expr("score + coalesce(rare_log, 0)").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", fold(7) == 2)
    return score_documents(docs, docs.where("not held_out"), ["doc_id", "held_out"])
