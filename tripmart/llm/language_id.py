"""Language identification by prediction by partial matching.

One byte context tree per language is counted from labelled texts: contexts of up to three
bytes, each followed by the bytes seen after it. Their escape probabilities are frozen into
code lengths (bits) for every next byte, backing off to shorter contexts. A text belongs to
the language that encodes its bytes, exactly as they are, in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bytetext import text_slices

#: Whole documents per language to learn from, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 1000
_CONTEXT = 3
_NO_LANGUAGE = "und"


@dataclass(frozen=True)
class ContextLevel:
    """What all languages know of contexts of one length. Strings are bytes packed into one number, the last one lowest."""

    strings: np.ndarray  # sorted: contexts with a byte that some language has seen after them
    lengths: np.ndarray  # bits of that byte, escapes included, [language, string]
    contexts: np.ndarray  # sorted
    escapes: np.ndarray  # bits for leaving a context, 0 where the language has not seen it, [language, context]


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of every language, shortest contexts first."""

    languages: tuple[str, ...]
    levels: tuple[ContextLevel, ...]

    def code_lengths(self, strings: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each string after the bytes before it, [language, string]."""
        bits = np.zeros((len(self.languages), len(strings)), np.float32)
        left = np.arange(len(strings))
        for order in range(_CONTEXT, -1, -1):
            level = self.levels[order]
            own = strings[left] & ((1 << 8 * (order + 1)) - 1)
            at, known = _find(level.strings, own)
            bits[:, left[known]] += level.lengths[:, at[known]]
            left, own = left[~known], own[~known]
            at, known = _find(level.contexts, own >> 8)
            bits[:, left[known]] += level.escapes[:, at[known]]
        bits[:, left] += 8
        return bits


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def _strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it; zeros stand before a text's start."""
    codes = data.astype(np.int64)
    total = codes.copy()
    for back in range(1, _CONTEXT + 1):
        before = np.zeros_like(codes)
        before[back:] = codes[:-back]
        for k in range(back):
            at = offsets[:-1] + k
            before[at[at < offsets[1:]]] = 0
        total += before << (8 * back)
    return total


def _freeze(languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Code lengths from each language's strings and how often it has seen them."""
    levels: list[ContextLevel] = []
    for order in range(_CONTEXT + 1):
        cut = (1 << 8 * (order + 1)) - 1
        strings = np.unique(np.concatenate([own & cut for own, _ in counts]))
        contexts, context = np.unique(strings >> 8, return_inverse=True)
        lengths, escapes = (np.zeros((len(languages), len(x)), np.float32) for x in (strings, contexts))
        for k, (own, times) in enumerate(counts):
            n = np.bincount(np.searchsorted(strings, own & cut), weights=times, minlength=len(strings))
            total, kinds = (np.bincount(context, weights=w, minlength=len(contexts)) for w in (n, n > 0))
            escapes[k] = np.log2((total + kinds) / np.maximum(kinds, 1), where=total > 0, out=np.zeros(len(total)))
            shorter = levels[-1].lengths[k][np.searchsorted(levels[-1].strings, strings & (cut >> 8))] if levels else 8
            seen = np.log2(np.maximum((total + kinds)[context], 1) / np.maximum(n, 1))
            lengths[k] = np.where(n > 0, seen, escapes[k][context] + shorter)
        levels.append(ContextLevel(strings, lengths, contexts, escapes))
    return ContextTrees(tuple(languages), tuple(levels))


def learn_languages(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> ContextTrees | None:
    """Context trees from rows of (doc_id, text, lang); None if no row has both text and lang.

    Learns from about ``documents_per_language`` whole texts of each language, all of them
    where there are fewer. Rows are chosen by a hash of doc_id, so reruns agree.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, documents_per_language / sizes[k])]), F.col("lang"))
    chosen = labelled.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)) < share)
    if chosen.isEmpty():
        chosen = labelled

    def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            kinds = langs.indices.to_numpy()
            for first, end, data, offsets in text_slices(batch.column(0)):
                lang = np.repeat(kinds[first:end], np.diff(offsets)).astype(np.int64)
                keys, n = np.unique(lang << 32 | _strings(data, offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(n)],
                    names=["lang", "string", "n"],
                )

    counted = (
        chosen.select("text", "lang")
        .mapInArrow(count_strings, "lang string, string long, n long")
        .groupBy("lang", "string")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    parts = {lang: part.sort_values("string") for lang, part in counted.groupby("lang")}
    languages = [lang for lang in languages if lang in parts]
    if not languages:
        return None
    return _freeze(languages, [(parts[k]["string"].to_numpy(np.int64), parts[k]["n"].to_numpy(float)) for k in languages])


def predict_language(documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``documents`` with lang_pred and score, from the whole text alone.

    The score is the language's share of the probabilities that all languages give the text.
    A text that is null or has no letter gets ``und`` and 0; columns of these names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    documents = documents.select(*kept)
    if trees is None:
        return documents.withColumns({"lang_pred": F.lit(_NO_LANGUAGE), "score": F.lit(0.0)})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(trees.languages)
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, end, data, offsets in text_slices(batch.column(batch.schema.get_field_index("text"))):
                filled = np.flatnonzero(np.diff(offsets))
                if not len(filled):
                    continue
                strings, place = np.unique(_strings(data, offsets), return_inverse=True)
                bits = np.stack([np.add.reduceat(each[place], offsets[filled], dtype=np.float64) for each in trees.code_lengths(strings)])
                best[first + filled] = bits.argmin(axis=0)
                score[first + filled] = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            columns = [batch.column(i) for i in keep]
            yield pa.RecordBatch.from_arrays([*columns, names.take(pa.array(best)), pa.array(score)], names=[*out, "lang_pred", "score"])

    source = documents.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    out = [*(c for c in kept if c != "text"), "lettered"]
    keep = [source.columns.index(c) for c in out]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*out).schema)
    return (
        source.mapInArrow(predict, f"{fields}, lang_pred string, score double")
        .withColumn("lang_pred", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(_NO_LANGUAGE))
        .withColumn("score", F.when(F.col("lettered"), F.col("score")).otherwise(0.0))
        .drop("lettered")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them (by checksum of doc_id) is held out of learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = learn_languages(documents.where(~held_out))
    return predict_language(documents.select("doc_id", held_out.alias("held_out"), "text"), trees)
