"""Repeated passages by prefix-free parsing.

A rolling hash over eight bytes triggers phrases: the byte whose hash is the smallest of the
``REACH`` following a passage's start is its anchor, and neighbouring starts with one anchor form
a phrase. Equal passages have equal anchors, so the parse lines up equal text wherever it stands.

The order of all suffixes of the corpus, to a depth of ``length`` bytes, comes from two parts:

* the parse: phrases grouped by the bytes after their anchors. A phrase whose whole context
  (its starts plus ``length`` bytes) occurs twice is repeated throughout and needs no more work;
* the dictionary: one copy of each context that shares its anchor's bytes with another one. Only
  their suffixes are compared start by start.

Highly repetitive text so shrinks to its distinct contexts, and text that never repeats leaves
after one look at its anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bytetext import SpanHashes, as_long, ranges, text_slices
from tripmart.llm.tables import doc_key, saved, text_tag, thinned

LENGTH = 200
REACH = 80


def _phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, last start) of the phrases over all passage starts."""
    lengths = np.diff(offsets)
    starts = ranges(offsets[:-1], np.maximum(0, lengths - length + 1))
    if not len(starts):
        return starts, starts, starts
    rolled = np.zeros(len(data) + 8, np.uint64)
    rolled[: len(data)] = data
    for width in (1, 2, 4):
        rolled[:-width] |= rolled[width:] << np.uint64(8 * width)
    least = (rolled * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(least), dtype=np.uint64)
    done = 1
    while done < REACH:
        step = min(done, REACH - done)
        least[:-step] = np.minimum(least[:-step], least[step:])
        done += step
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)])
    return anchors[new], starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]]


def _parse(length: int):
    """Per phrase the hash of the bytes that its starts share, of its context, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in text_slices(batch.column(0)):
                anchor, first, last = _phrases(data, offsets, length)
                if len(anchor):
                    spans = SpanHashes(data)
                    row = np.searchsorted(offsets, first, side="right") - 1
                    owner = [c.take(pa.array(row + begin)) for c in batch.columns[1:]]
                    place = [pa.array((first - offsets[row]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))]
                    hashes = [as_long(spans(anchor, anchor + length - REACH + 1)), as_long(spans(first, last + length))]
                    yield pa.RecordBatch.from_arrays([*hashes, *owner, *place], names=["shared", "context", *batch.schema.names[1:], "start", "starts"])

    return run


def _cut_contexts(length: int):
    """The bytes of single phrases' contexts, from (text, places) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(1)
            for begin, end, data, offsets in text_slices(batch.column(0)):
                own = places.slice(begin, end - begin)
                flat, counts = own.flatten(), own.value_lengths().to_numpy()
                row = np.repeat(np.arange(end - begin), counts)
                start, starts = flat.field("start").to_numpy(), flat.field("starts").to_numpy()
                low = offsets[row] + start
                texts = pa.array([data[a:b].tobytes() for a, b in zip(low, low + starts + length - 1, strict=True)], pa.binary())
                owner = [c.take(pa.array(row + begin)) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays([texts, flat.field("shared"), flat.field("alone"), *owner, flat.field("start")], names=["bytes", "shared", "alone", *batch.schema.names[2:], "start"])

    return run


def _suffixes(length: int, owned: bool):
    """Hashes of all passages in contexts; with their places if ``owned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(0)):
                counts = np.diff(offsets) - length + 1
                at = ranges(offsets[:-1], counts)
                row = np.repeat(np.arange(end - begin), counts)
                found = [as_long(SpanHashes(data)(at, at + length)), batch.column(1).take(pa.array(row + begin))]
                names = ["passage", "shared"]
                if owned:
                    start = batch.column(4).to_numpy()[begin:end][row] + at - offsets[row]
                    found += [batch.column(2).take(pa.array(row + begin)), batch.column(3).take(pa.array(row + begin)), pa.array(start.astype(np.int32))]
                    names += ["doc_key", "tag", "start"]
                yield pa.RecordBatch.from_arrays(found, names=names)

    return run


def repeated_starts(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of passage starts (doc_key, tag, start, starts) whose ``length`` bytes also start elsewhere.

    ``documents`` has text, doc_key and tag. Starts are byte offsets in the UTF-8 text.
    """
    parsed = documents.select("text", "doc_key", "tag").where(F.octet_length("text") >= length).mapInArrow(
        _parse(length), "shared long, context long, doc_key long, tag int, start int, starts int"
    )
    # Written first: a join of two plain shuffles can split a group that holds many rows.
    groups = saved(spark, parsed.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared"), "shared-anchors")
    phrases = saved(spark, thinned(parsed, groups, ["shared"]).join(groups, "shared"), "shared-phrases")

    place = F.struct("doc_key", "tag", "start")
    contexts = phrases.groupBy("shared", "context").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    contexts = saved(spark, contexts, "phrase-contexts")
    repeated = phrases.join(contexts.where("n > 1").select("shared", "context"), ["shared", "context"]).select("doc_key", "tag", "start", "starts")

    open_groups = contexts.groupBy("shared").agg(F.count("*").alias("kinds")).where("kinds > 1").select("shared")
    dictionary = contexts.join(open_groups, "shared").select("shared", "context", (F.col("n") == 1).alias("alone"), "place.*")
    dictionary = dictionary.join(phrases.dropDuplicates(["shared", "context"]).select("shared", "context", "starts"), ["shared", "context"])
    by_document = dictionary.groupBy("doc_key", "tag").agg(F.collect_list(F.struct("shared", "alone", "start", "starts")).alias("places"))
    cut = (
        documents.select("text", "doc_key", "tag").join(by_document, ["doc_key", "tag"]).select("text", "places", "doc_key", "tag")
        .dropDuplicates(["doc_key", "tag"])
        .mapInArrow(_cut_contexts(length), "bytes binary, shared long, alone boolean, doc_key long, tag int, start int")
    )
    cut = saved(spark, cut, "phrase-dictionary")

    passages = cut.select("bytes", "shared").mapInArrow(_suffixes(length, owned=False), "passage long, shared long")
    # Written first, so that the join can split a passage that many texts hold.
    twice = saved(spark, passages.groupBy("passage", "shared").agg(F.count("*").alias("n")).where("n > 1").select("passage", "shared"), "repeated-passages")
    alone = cut.where("alone").select("bytes", "shared", "doc_key", "tag", "start")
    single = alone.mapInArrow(_suffixes(length, owned=True), "passage long, shared long, doc_key long, tag int, start int").join(twice, ["passage", "shared"])
    return repeated.unionByName(single.select("doc_key", "tag", "start", F.lit(1).alias("starts")))


def _remove(length: int):
    """Per row what is left of the text without the bytes that passages from the given starts cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(1)
            removed, spans, digests, kept = [], [], [], []
            for begin, end, data, offsets in text_slices(batch.column(0)):
                own = runs.slice(begin, end - begin)
                flat, counts = own.flatten(), own.value_lengths().fill_null(0).to_numpy()
                low = np.repeat(offsets[:-1], counts) + flat.field("start").to_numpy()
                cover = np.bincount(low, minlength=len(data) + 1) - np.bincount(low + flat.field("starts").to_numpy() + length - 1, minlength=len(data) + 1)
                gone = np.cumsum(cover) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[offsets[:-1]] = gone[offsets[:-1]]
                sums, marks = np.r_[0, np.cumsum(gone[:-1])], np.r_[0, np.cumsum(opens[:-1])]
                removed.append(np.diff(sums[offsets]))
                spans.append(np.diff(marks[offsets]))
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    left = data[a:b][~gone[a:b]].tobytes()
                    kept.append(left)
                    digests.append(hashlib.sha256(left).hexdigest())
            whole = lambda parts: pa.array(np.concatenate(parts or [np.zeros(0, np.int64)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([whole(removed), whole(spans), pa.array(digests, pa.string()), pa.array(kept, pa.binary()), *batch.columns[2:]], names=["n_removed", "n_spans", "kept_sha256", "kept", *batch.schema.names[2:]])

    return run


def remove_repeats(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) the text without passages that occur more than once.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in
    this text or another; all strings are judged on the input. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 and kept (the remaining bytes, which may break
    inside a character). Null texts count as empty. Repeated rows repeat each other.
    """
    keyed = documents.select("text", "doc_id", doc_key(), text_tag())
    found = repeated_starts(spark, keyed, length)
    runs = saved(spark, found.groupBy("doc_key", "tag").agg(F.collect_set(F.struct("start", "starts")).alias("runs")), "repeated-runs")
    joined = keyed.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).join(runs, ["doc_key", "tag"], "left")
    return joined.select("text", "runs", "doc_id", "n_bytes").mapInArrow(
        _remove(length), "n_removed long, n_spans long, kept_sha256 string, kept binary, doc_id long, n_bytes long"
    ).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that occur elsewhere are removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(spark, documents).drop("kept")
