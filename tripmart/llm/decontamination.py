"""Benchmark passages inside documents, found by winnowing.

Texts are compared as lower-cased words. Of every six consecutive five-word grams the one
with the smallest hash is kept as a fingerprint, so any ten words that a document shares with
a benchmark item have a fingerprint in common. Documents and items meet on fingerprints; each
meeting document is then extended over its items' windows of ten words, which gives the exact
words hit. An item of fewer than ten words counts as one window; documents look those up by
all their grams of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bytetext import ALPHANUMERIC, LOWER, SpanHashes, as_long, lists, ranges, shingle_hashes, text_slices, words
from tripmart.llm.tables import doc_key, row_name, saved, small_enough, text_tag, thinned

WINDOW = 10
GRAM = 5
#: Most benchmark fingerprints, and items, that are sent to every executor; more are joined by shuffle.
MAX_BROADCAST_ROWS = 200_000


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each lower-cased word, first word of each row and the total)."""
    start, end, first = words(data, offsets, ALPHANUMERIC)
    return SpanHashes(LOWER[data])(start, end), first


def fingerprints(grams: np.ndarray, first: np.ndarray, size: int = WINDOW - GRAM + 1) -> np.ndarray:
    """Positions of the smallest gram of every ``size`` consecutive ones within a row."""
    last = np.repeat(first[1:] - GRAM + 1, np.maximum(0, np.diff(first)))[: len(grams)]
    within = np.flatnonzero(np.arange(len(grams)) + size <= last)
    if not len(within):
        return within
    least = np.lib.stride_tricks.sliding_window_view(grams, size)[within].argmin(axis=1) + within
    return least[np.r_[True, least[1:] != least[:-1]]]


def _rows_of(positions: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.bincount(np.searchsorted(first, positions, side="right") - 1, minlength=len(first) - 1)


def _fingerprint_lists(short_sizes: tuple[int, ...]):
    """Per row the distinct hashes by which its passages are looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(0)):
                hashed, first = _hashed_words(data, offsets)
                grams = shingle_hashes(hashed, GRAM)
                at = fingerprints(grams, first)
                rows, found = np.searchsorted(first, at, side="right") - 1, grams[at]
                for size in short_sizes:
                    grams = shingle_hashes(hashed, size)
                    row = np.searchsorted(first, np.arange(len(grams)), side="right") - 1
                    whole = np.arange(len(grams)) + size <= first[row + 1]
                    rows, found = np.r_[rows, row[whole]], np.r_[found, grams[whole] + np.uint64(size)]
                order = np.lexsort((found, rows))
                rows, found = rows[order], found[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
                counts = np.bincount(rows[new], minlength=end - begin)
                yield pa.RecordBatch.from_arrays([lists(as_long(found[new]), counts), *(c.slice(begin, end - begin) for c in batch.columns[1:])], names=["prints", *batch.schema.names[1:]])

    return run


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item its number of words and the hashes under which documents find it."""
    for batch in batches:
        for begin, end, data, offsets in text_slices(batch.column(0)):
            hashed, first = _hashed_words(data, offsets)
            found = []
            for k in range(end - begin):
                own = hashed[first[k] : first[k + 1]]
                if len(own) >= WINDOW:
                    grams = shingle_hashes(own, GRAM)
                    found.append(np.unique(grams[fingerprints(grams, np.array([0, len(own)]))]))
                else:
                    found.append(shingle_hashes(own, len(own)) + np.uint64(len(own)) if len(own) else own)
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(first)), lists(as_long(np.concatenate(found)), np.array([len(x) for x in found])), *(c.slice(begin, end - begin) for c in batch.columns[1:])], names=["n_words", "prints", *batch.schema.names[1:]])


def _windows(text: str) -> tuple[int, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    hashed, _ = _hashed_words(data, np.array([0, len(data)]))
    size = min(WINDOW, len(hashed))
    return size, np.unique(shingle_hashes(hashed, size)) if size else hashed


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words hit and items found of documents that met items; items come as (id, text)."""
    known: dict[str, tuple[int, np.ndarray]] = {}
    for batch in batches:
        items = batch.column(1)
        n_hit, found = [], []
        for _, _, data, offsets in text_slices(batch.column(0)):
            hashed, first = _hashed_words(data, offsets)
            for k in range(len(first) - 1):
                own = hashed[first[k] : first[k + 1]]
                grams = {}
                hit, names = np.zeros(len(own) + 1, np.int64), []
                for item in items[len(n_hit)].as_py():
                    if item["item_text"] not in known:
                        known[item["item_text"]] = _windows(item["item_text"])
                    size, windows = known[item["item_text"]]
                    if size not in grams:
                        grams[size] = shingle_hashes(own, size)
                    at = np.flatnonzero(np.isin(grams[size], windows))
                    if len(at):
                        if item["item_id"] is not None:
                            names.append(str(item["item_id"]))
                        np.add.at(hit, at, 1)
                        np.add.at(hit, at + size, -1)
                n_hit.append(int((np.cumsum(hit) > 0).sum()))
                found.append(sorted(set(names)))
            if len(known) > 20_000:
                known.clear()
        yield pa.RecordBatch.from_arrays([pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.string())), *batch.columns[2:]], names=["n_hit", "items", *batch.schema.names[2:]])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(words(data, offsets, ALPHANUMERIC)[2]) for _, _, data, offsets in text_slices(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])), *batch.columns[1:]], names=["n_words", *batch.schema.names[1:]])


def benchmark_hits(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share a window with an item: doc_key, tag, n_hit (words hit), items (ids as sorted text).

    ``tag`` tells rows of one doc_key with different texts apart; fully repeated rows give one.
    Null and empty texts, and items without words, meet nothing. Items without an id are found like
    all others and only missing from ``items``.
    """
    documents = documents.select("text", doc_key(), text_tag())
    items = (
        benchmark.where("text is not null").select("text", row_name("item_id", "text").alias("item"), F.col("item_id").cast("long"), F.col("text").alias("item_text"))
        .mapInArrow(_item_prints, "n_words long, prints array<long>, item long, item_id long, item_text string").where("n_words > 0")
    )
    items = saved(spark, items, "benchmark-prints")
    short = tuple(sorted(r[0] for r in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()))
    prints = items.select("item", F.explode("prints").alias("print")).distinct()
    texts = items.select("item", "item_id", "item_text").distinct()
    if small_enough(prints, MAX_BROADCAST_ROWS):
        prints, texts = F.broadcast(prints), F.broadcast(texts)
    met = (
        documents.mapInArrow(_fingerprint_lists(short), "prints array<long>, doc_key long, tag int")
        .select("doc_key", "tag", F.explode("prints").alias("print"))
        .join(prints, "print").select("doc_key", "tag", "item").distinct()
    )
    met = saved(spark, met, "benchmark-meetings")
    candidates = met.join(texts, "item").groupBy("doc_key", "tag").agg(F.collect_set(F.struct("item_id", "item_text")).alias("met"))
    return (
        thinned(documents, met, ["doc_key", "tag"]).join(candidates, ["doc_key", "tag"]).select("text", "met", "doc_key", "tag")
        .mapInArrow(_extend, "n_hit long, items array<string>, doc_key long, tag int")
        .where("n_hit > 0").dropDuplicates(["doc_key", "tag"])
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in benchmark passages, and the items they come from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("text", "doc_id")
    hits = saved(spark, benchmark_hits(spark, documents, spark.read.parquet(f"{folder}/benchmark.parquet")), "benchmark-hits")
    counted = documents.select("text", "doc_id", doc_key(), text_tag()).mapInArrow(_count_words, "n_words long, doc_id long, doc_key long, tag int")
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, ["doc_key", "tag"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def without_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that share no window with the folder's benchmark, columns unchanged."""
    hits = saved(spark, benchmark_hits(spark, documents, spark.read.parquet(f"{folder}/benchmark.parquet")), "benchmark-hits")
    rows = documents.select(F.struct(*documents.columns).alias("row"), doc_key(), text_tag())
    return rows.join(hits, ["doc_key", "tag"], "left_anti").select("row.*")
