"""Score text quality with a small byte-level convolutional network, trained and applied in NumPy.

Bytes become vectors, learned filters slide over them, and each chunk of the
text keeps the strongest response of every filter.  Chunks overlap by half and
cover the whole text; the mean and the maximum of their hidden values give one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.batches import map_texts
from graphloom.llm.language import fold
from graphloom.llm.words import text_bytes

WIDTH, DEPTH, FILTERS, HIDDEN = 8, 8, 32, 16  # bytes a filter sees, values a byte, filters, hidden values
HOP = 64  # bytes between chunks; a chunk is two hops long
TILE = 4096  # hops computed at once
SAMPLE = 1200  # labelled texts of each class used for training
EXCERPT = 1024  # characters of a training text, from a random place
EPOCHS, BATCH, RATE = 8, 50, 0.005


def initial(seed: int = 1) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed).standard_normal
    return {k: v.astype(np.float32) for k, v in {
        "bytes": draw((256, DEPTH)) * 0.5, "filters": draw((WIDTH * DEPTH, FILTERS)) * 0.15,
        "shift": np.zeros(FILTERS), "hidden": draw((FILTERS, HIDDEN)) * 0.2, "offset": np.full(HIDDEN, 0.1),
        "out": draw(2 * HIDDEN) * 0.2, "bias": np.zeros(1)}.items()}


def padded_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each filled with zeros to whole hops (one at least), and each text's first hop."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    hops = (sizes + WIDTH) // HOP + 1
    first = np.concatenate([[0], np.cumsum(hops)])
    out = np.zeros(first[-1] * HOP + WIDTH, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * HOP - offsets[:-1], sizes)] = data
    return out, first


def responses(data: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Response of every filter at every byte, as (hops, bytes of a hop, filters)."""
    vectors = model["bytes"][data]
    n = len(data) - WIDTH
    out = np.empty((n // WIDTH, WIDTH, FILTERS), np.float32)
    for k in range(WIDTH):  # non-overlapping windows from each start, so that a product needs no copy
        np.matmul(vectors[k:k + n].reshape(-1, WIDTH * DEPTH), model["filters"], out=out[:, k])
    return out.reshape(-1, HOP, FILTERS)


def pool(peaks: np.ndarray, first: np.ndarray, model: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Chunks' strongest responses, their hidden values and each text's logit."""
    following = np.arange(1, len(peaks) + 1)
    following[first[1:] - 1] -= 1  # a text's last chunk is its last hop
    chunks = np.maximum(peaks, peaks[following])
    held = np.maximum(np.maximum(chunks + model["shift"], 0) @ model["hidden"] + model["offset"], 0)
    mean = np.add.reduceat(held, first[:-1]) / np.diff(first)[:, None]
    both = np.concatenate([mean, np.maximum.reduceat(held, first[:-1])], axis=1)
    return following, chunks, held, both, both @ model["out"] + model["bias"]


def gradients(texts: pa.Array, wanted: np.ndarray, model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss; only the strongest response of a chunk passes one on."""
    data, first = padded_texts(texts)
    all_ = responses(data, model)
    place = all_.argmax(axis=1)
    peaks = np.take_along_axis(all_, place[:, None], axis=1)[:, 0]
    following, chunks, held, both, logit = pool(peaks, first, model)
    up = ((1 / (1 + np.exp(-logit)) - wanted) / len(wanted)).astype(np.float32)
    text = np.repeat(np.arange(len(wanted)), np.diff(first))
    to_both = up[:, None] * model["out"]
    top = (held == both[text, HIDDEN:]).astype(np.float32)
    top /= np.add.reduceat(top, first[:-1])[text]  # equal chunks share the gradient of their maximum
    to_held = to_both[text, :HIDDEN] / np.diff(first)[text, None] + to_both[text, HIDDEN:] * top
    to_held *= held > 0
    active = np.maximum(chunks + model["shift"], 0)
    to_chunk = (to_held @ model["hidden"].T) * (active > 0)
    own = peaks >= peaks[following]
    to_peak = to_chunk * own
    np.add.at(to_peak, following, to_chunk * ~own)
    start = np.arange(len(peaks))[:, None] * HOP + place
    windows = start[..., None] + np.arange(WIDTH)
    seen = data[windows]
    to_filter = np.einsum("hf,hfwd->wdf", to_peak, model["bytes"][seen], optimize=True)
    to_byte = to_peak[..., None, None] * model["filters"].reshape(WIDTH, DEPTH, FILTERS).transpose(2, 0, 1)
    flat = to_byte.reshape(-1, DEPTH)
    return {
        "bytes": np.stack([np.bincount(seen.reshape(-1), flat[:, d], 256) for d in range(DEPTH)], axis=1),
        "filters": to_filter.reshape(WIDTH * DEPTH, FILTERS), "shift": to_chunk.sum(axis=0),
        "hidden": active.T @ to_held, "offset": to_held.sum(axis=0), "out": up @ both, "bias": up.sum(keepdims=True)}


def train(texts: pa.Array, labels: np.ndarray, share: float, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the network by Adam; ``share`` of label 1 among all labelled texts sets the level of its scores."""
    model, rng = initial(seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step, total = 0, EPOCHS * -(-len(labels) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            step += 1
            for k, g in gradients(texts.take(pa.array(rows)), labels[rows], model).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
                model[k] = (model[k] - RATE * (1 - step / (total + 1)) * change).astype(np.float32)
    seen = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    share = min(max(share, 0.01), 0.99)
    model["bias"] = model["bias"] + np.float32(np.log(share / (1 - share)) - np.log(seen / (1 - seen)))
    return model


def score(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    """Probability of label 1 for each whole text."""
    data, first = padded_texts(texts)
    peaks = np.concatenate([
        responses(data[at * HOP:min(at + TILE, first[-1]) * HOP + WIDTH], model).max(axis=1)
        for at in range(0, int(first[-1]), TILE)])
    return 1 / (1 + np.exp(-pool(peaks, first, model)[-1].astype(np.float64)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Train on at most ``sample`` labelled texts of each class, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1; null rows are skipped).  Each text gives an
    excerpt of ``EXCERPT`` characters from a random place.  Without labels every text scores about 0.5.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    drawn = [labels.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    place = F.expr(f"1 + pmod(xxhash64(doc_id), greatest(length(text) - {EXCERPT}, 1))").cast("int")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select(
        "doc_id", "quality", F.substring("text", place, F.lit(EXCERPT)).alias("text")).orderBy("doc_id").toArrow()
    total = sum(sizes.values())
    return train(rows.column("text").combine_chunks(), rows.column("quality").to_numpy().astype(np.float32),
                 sizes.get(1, 0) / total if total else 0.5)


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``score``, the probability that a text is good; null counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "text", lambda texts: {"score": pa.array(score(texts, held.value))}, "score double", keep,
                     max_bytes=4 << 20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", fold(5) == 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(5) != 0)
    scores = score_quality(docs, learn_quality(docs, labels), ["doc_id", "held_out"])
    return scores.withColumn("predicted", F.expr("int(score >= 0.3)"))
