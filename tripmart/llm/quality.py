"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded by how its bytes divide over kinds
of characters, how often a word repeats the one before it, and which words it has, by hash; a gated
attention layer, trained on document labels alone, weighs the encoded passages, and the weighted sum
is scored. One bad passage in a long text can so decide. Training and scoring see every passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bytetext import NOT_SPACE, SpanHashes, text_slices, words

#: Most labelled documents to train on; above it, a sample by hash of doc_id.
TRAINING_DOCUMENTS = 6000
#: Most bytes of text to train on, about; above it, fewer documents are taken, each of them whole.
TRAINING_BYTES = 1 << 26
PASSAGE_BYTES = 600
#: Groups of words, by hash, whose shares in a passage are features.
WORD_GROUPS = 64
THRESHOLD = 0.3

#: Kinds of bytes: every ASCII punctuation mark by itself, then classes of the rest.
_KIND = np.zeros(256, np.int64)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_MARKS] = np.arange(7, 7 + len(_MARKS))
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[32], _KIND[10], _KIND[128:] = 1, 2, 3, 4, 5, 6
_KINDS = 7 + len(_MARKS)
_FEATURES = _KINDS + 2 + WORD_GROUPS
_HIDDEN = 16


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, passages of each row); an empty text is one empty passage."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.r_[0, np.cumsum(counts)[:-1]]
    inside = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    passage = np.repeat(first, lengths) + inside // PASSAGE_BYTES
    total = int(counts.sum())
    hist = np.bincount(passage * _KINDS + _KIND[data], minlength=total * _KINDS).reshape(total, _KINDS)
    size = hist.sum(axis=1, keepdims=True)
    start, end, _ = words(data, offsets, NOT_SPACE)
    spelled = SpanHashes(data)(start, end)
    again = np.bincount(passage[start[1:]][spelled[1:] == spelled[:-1]], minlength=total)
    spoken = np.maximum(1, np.bincount(passage[start], minlength=total))
    group = (spelled >> np.uint64(40)).astype(np.int64) % WORD_GROUPS
    groups = np.bincount(passage[start] * WORD_GROUPS + group, minlength=total * WORD_GROUPS).reshape(total, WORD_GROUPS)
    shares = np.log1p(20.0 * groups / spoken[:, None])
    return np.c_[np.log1p(200.0 * hist / np.maximum(size, 1)), size == 0, 5 * again / spoken, shares].astype(np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Gated attention over encoded passages with a logistic output."""

    def __init__(self, features: int) -> None:
        rng = np.random.default_rng(7)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = {
            "encode": draw(features, _HIDDEN), "encode_bias": np.zeros(_HIDDEN),
            "value": draw(_HIDDEN, _HIDDEN), "gate": draw(_HIDDEN, _HIDDEN), "attend": draw(_HIDDEN),
            "out": draw(_HIDDEN), "out_bias": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.r_[0, np.cumsum(counts)[:-1]]
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(hidden @ w["value"]), _sigmoid(hidden @ w["gate"])
        energy = (value * gate) @ w["attend"]
        share = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        share /= np.repeat(np.add.reduceat(share, starts), counts)
        pooled = np.add.reduceat(share[:, None] * hidden, starts, axis=0)
        return {"hidden": hidden, "value": value, "gate": gate, "share": share, "pooled": pooled, "score": _sigmoid(pooled @ w["out"] + w["out_bias"])}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, counts)["score"]

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> PassageAttention:
        """Adam on the mean log loss with a small weight penalty, over all rows at each step."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.05
        x, starts, w = (x - self.mean) / self.scale, np.r_[0, np.cumsum(counts)[:-1]], self.weights
        first = {k: np.zeros_like(v) for k, v in w.items()}
        second = {k: np.zeros_like(v) for k, v in w.items()}
        for step in range(1, steps + 1):
            f = self._forward(x, counts)
            error = (f["score"] - labels) / len(labels)
            by_passage = np.repeat(error, counts)
            pull = f["hidden"] @ w["out"]
            mean_pull = np.repeat(np.add.reduceat(f["share"] * pull, starts), counts)
            energy = by_passage * f["share"] * (pull - mean_pull)
            value = energy[:, None] * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
            gate = energy[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
            hidden = (by_passage * f["share"])[:, None] * w["out"] + value @ w["value"].T + gate @ w["gate"].T
            hidden *= 1 - f["hidden"] ** 2
            slopes = {
                "encode": x.T @ hidden, "encode_bias": hidden.sum(axis=0),
                "value": f["hidden"].T @ value, "gate": f["hidden"].T @ gate, "attend": (f["value"] * f["gate"]).T @ energy,
                "out": f["pooled"].T @ error, "out_bias": np.array([error.sum()]),
            }
            for k, slope in slopes.items():
                slope = slope + 1e-4 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> PassageAttention | None:
    """The model fitted to ``labels`` (doc_id, quality) of ``documents``; None without labelled texts.

    Trains on at most about ``most`` labelled documents and ``TRAINING_BYTES`` of text, drawn by hash of
    doc_id and taken whole. Of repeated labels the higher counts.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    count = labels.count()
    drawn = lambda share: labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * share))
    share = min(1.0, most / max(count, 1))
    size = documents.join(F.broadcast(drawn(share)), "doc_id").agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chosen = drawn(share * min(1.0, TRAINING_BYTES / max(size, 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                x, counts = encode_passages(data, offsets)
                bags = np.split(x, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array([bag.tobytes() for bag in bags], pa.binary()), *(c.slice(first, end - first) for c in batch.columns[1:])], names=["bag", "doc_id", "quality"])

    rows = (
        documents.select("text", "doc_id").where("text is not null")
        .join(F.broadcast(chosen), "doc_id").select("text", "doc_id", "quality")
        .mapInArrow(encode, "bag binary, doc_id long, quality int")
        .toPandas().sort_values(["doc_id", "bag"])
    )
    if rows.empty:
        return None
    bags = [np.frombuffer(bag, np.float32).reshape(-1, _FEATURES) for bag in rows["bag"]]
    x = np.concatenate(bags)
    return PassageAttention(x.shape[1]).fit(x, np.array([len(bag) for bag in bags]), rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, model: PassageAttention | None, column: str = "score") -> DataFrame:
    """``documents`` with a quality score from 0 to 1 over all passages of the text, in ``column``.

    A null text is scored as an empty one. Without a model every score is 0.5. A column of that
    name is replaced.
    """
    documents = documents.drop(column)
    if model is None:
        return documents.withColumn(column, F.lit(0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(*encode_passages(data, offsets)) for _, _, data, offsets in text_slices(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], names=[*batch.schema.names, column])

    text = documents.columns.index("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(score, f"{fields}, `{column}` double")


def held_out_of_learning() -> F.Column:
    """A fifth of the documents, by checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fitted_quality(spark: SparkSession, documents: DataFrame, folder: str) -> PassageAttention | None:
    """The quality model learned from the folder's labels, without the held-out documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out_of_learning())
    return learn_quality(documents, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, fitted_quality(spark, documents, folder)).drop("text")
    return scored.select("doc_id", held_out_of_learning().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents whose score reaches the threshold, columns unchanged."""
    column = "score"
    while column in documents.columns:
        column += "_"
    scored = score_quality(documents, fitted_quality(spark, documents, folder), column)
    return scored.where(F.col(column) >= THRESHOLD).select(*documents.columns)
