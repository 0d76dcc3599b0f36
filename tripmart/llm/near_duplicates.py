"""Near-duplicate documents by word shingles: MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct five-word shingles. Its signature has 32 MinHash symbols
of 16 bits. Two sets of similarity 0.85 differ in about 5 of the 32 symbols and in more than
``MOST_ERRORS`` = 15 with a chance of three in a million (0.8: one in ten thousand). The
signature is cut into 8 chunks of 4 symbols: with at most 15 errors some chunk has at most one,
so the four ways of leaving one symbol out of each chunk give 32 keys, one of which every pair
under the distance shares. Links are confirmed on the full shingle sets.

Groups of one key can be large. Documents with equal sets are one node from the start. Each
key's documents are compared with the one that shares most keys with others, its centre, and
kept as their differences from it, which are short among near copies. Links to the centre form
components. Documents of one centre that are still in different components are then compared by
their differences inside the join, exactly, so that only true links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bytetext import LOWER, NOT_SPACE, SpanHashes, as_long, lists, mix, shingle_hashes, text_slices, words
from tripmart.llm.components import connected_components
from tripmart.llm.tables import one_per_name, row_name, saved, thinned

SHINGLE = 5
SYMBOLS = 32
CHUNK = 4
MOST_ERRORS = 2 * SYMBOLS // CHUNK - 1
_SEEDS = np.random.default_rng(4).integers(1, 2**63, (2, SYMBOLS), dtype=np.uint64) | np.uint64(1)
_SKETCH = [f"sketch{k}" for k in range(SYMBOLS // 8)]


def _shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row."""
    start, end, first = words(data, offsets, NOT_SPACE)
    hashed = SpanHashes(LOWER[data])(start, end)
    shingles, sets = shingle_hashes(hashed, SHINGLE), []
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= SHINGLE:
            sets.append(np.unique(shingles[low : high - SHINGLE + 1]))
        else:
            sets.append(shingle_hashes(hashed[low:high], high - low) if high > low else hashed[:0])
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per (text, doc_id): doc_id, set size, two set hashes, sketch and index keys."""
    for batch in batches:
        for begin, end, data, offsets in text_slices(batch.column(0)):
            sets = _shingle_sets(data, offsets)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            joined = np.concatenate(sets) if len(filled) else np.zeros(1, np.uint64)
            starts = (np.cumsum(sizes) - sizes)[filled]
            symbols = np.zeros((len(sets), SYMBOLS), np.uint64)
            digests = np.zeros((2, len(sets)), np.uint64)
            if len(filled):
                for k, (flip, times) in enumerate(_SEEDS.T):
                    symbols[filled, k] = np.minimum.reduceat((joined ^ flip) * times, starts) & np.uint64(0xFFFF)
                for k in (0, 1):
                    digests[k, filled] = np.add.reduceat(mix(joined + np.uint64(k + 1)), starts)
            keys = np.empty((len(sets), SYMBOLS), np.uint64)
            for k in range(SYMBOLS):
                chunk = k - k % CHUNK
                keys[:, k] = k << 48
                for place, other in enumerate(j for j in range(chunk, chunk + CHUNK) if j != k):
                    keys[:, k] |= symbols[:, other] << np.uint64(16 * place)
            sketch = np.ascontiguousarray(symbols.astype(np.uint8)).view(np.uint64)
            columns = [batch.column(1).slice(begin, end - begin), pa.array(sizes), as_long(digests[0]), as_long(digests[1])]
            columns += [as_long(np.ascontiguousarray(sketch[:, k])) for k in range(len(_SKETCH))]
            columns.append(lists(as_long(keys[filled].ravel()), np.where(sizes > 0, SYMBOLS, 0)))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", *_SKETCH, "keys"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text beside the row's other columns."""
    for batch in batches:
        for begin, end, data, offsets in text_slices(batch.column(0)):
            sets = _shingle_sets(data, offsets)
            shingles = lists(as_long(np.concatenate(sets)), np.array([len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([shingles, *(c.slice(begin, end - begin) for c in batch.columns[1:])], names=["shingles", *batch.schema.names[1:]])


def _errors(x: str, y: str) -> F.Column:
    """Symbols in which two sketches (eight symbols of a byte to a long) differ."""
    total = []
    for part in _SKETCH:
        bits = F.col(f"{x}.{part}").bitwiseXOR(F.col(f"{y}.{part}"))
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        total.append(F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101))))
    return reduce(lambda p, q: p + q, total)


def _may_link(x: str, y: str, percent: int) -> F.Column:
    """Signature distance and set sizes allow a link."""
    small, large = F.least(f"{x}.n", f"{y}.n"), F.greatest(f"{x}.n", f"{y}.n")
    return (small * 100 >= large * percent) & (_errors(x, y) <= MOST_ERRORS)


def near_duplicate_components(spark: SparkSession, documents: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked if their sets' intersection is at least ``percent`` hundredths of their
    union. component_id is the smallest doc_id reachable over links. Null and empty texts have
    no shingles and no link; rows without doc_id have no component; texts that share a doc_id
    count as one document, which has the links of all of them.
    """
    rows = saved(
        spark,
        documents.select("text", "doc_id").mapInArrow(
            _signatures, f"doc_id long, n_shingles long, set_a long, set_b long, {', '.join(f'{c} long' for c in _SKETCH)}, keys array<long>"
        ),
        "shingle-signatures",
    )
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    several = F.min(F.struct(*same)) != F.max(F.struct(*same))
    if not filled.groupBy("doc_id").agg(several.alias("several")).where("several").isEmpty():
        return _components_of_shared_ids(spark, documents, percent)
    first = F.min(F.struct(F.col("doc_id").alias("node"), *_SKETCH, "keys"))
    classes = saved(spark, filled.groupBy(*same).agg(first.alias("first")).select(*same, "first.*"), "shingle-classes")
    # Only numbers are exploded; sketches and texts join the few documents that meet others.
    members = classes.select(F.explode("keys").alias("key"), F.col("node").alias("id"))
    # Written first: a join of two plain shuffles can split a key that holds many rows.
    met = saved(spark, members.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"), "shared-keys")
    members = saved(spark, thinned(members, met, ["key"]).join(met, "key"), "signature-groups")
    central = saved(spark, members.groupBy("id").agg(F.sum("times").alias("central")), "central-documents")
    members = members.drop("times").join(central, "id")

    centres = members.groupBy("key").agg(F.max_by("id", F.struct("central", "id")).alias("centre"))
    met = members.join(centres, "key").groupBy("id").agg(F.collect_set("centre").alias("centres"))
    met = saved(spark, met.join(classes.select(F.col("node").alias("id"), *_SKETCH), "id"), "documents-by-centre")

    texts = thinned(documents.select("text", F.col("doc_id").cast("long").alias("id")), met, ["id"]).join(met, "id").dropDuplicates(["id"])
    fields = ", ".join(f"{c} long" for c in _SKETCH)
    sets = texts.select("text", "id", "centres", *_SKETCH).mapInArrow(_full_sets, f"shingles array<long>, id long, centres array<long>, {fields}")
    sets = saved(spark, sets, "shingle-sets").withColumn("centre", F.explode("centres"))
    less, more = F.array_except("of_centre", "shingles"), F.array_except("shingles", "of_centre")
    apart = sets.drop("centres").join(sets.where("id = centre").select("centre", F.col("shingles").alias("of_centre")), "centre")
    apart = apart.select("centre", "id", F.size("shingles").alias("n"), *_SKETCH, F.size("of_centre").alias("size"), less.alias("less"), more.alias("more"))
    apart = saved(spark, apart, "set-differences")

    def similar(both: F.Column, n: F.Column) -> F.Column:
        return both * 100 >= (n - both) * percent

    links = apart.where((F.col("id") != F.col("centre")) & similar(F.col("size") - F.size("less"), F.col("size") + F.col("n")))
    links = saved(spark, links.select(F.col("centre").alias("a"), F.col("id").alias("b")), "central-links")
    labels = connected_components(spark, links)
    named = apart.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = saved(spark, named, "named-differences")
    open_groups = named.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("centre")
    named = saved(spark, named.join(saved(spark, open_groups, "open-centres"), "centre"), "open-groups")
    x, y = (named.select("centre", F.struct("id", "n", "component", "size", "less", "more", *_SKETCH).alias(c)) for c in "xy")
    both = F.col("x.size") - F.size(F.array_union("x.less", "y.less")) + F.size(F.array_intersect("x.more", "y.more"))
    new = (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent)
    rest = x.join(y, "centre").where(new & similar(both, F.col("x.n") + F.col("y.n"))).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    rest = saved(spark, rest.distinct(), "remaining-links")
    if not rest.isEmpty():
        labels = connected_components(spark, links.unionByName(rest))

    by_class = classes.select(*same, "node").join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return rows.select("doc_id", *same).join(by_class, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _components_of_shared_ids(spark: SparkSession, documents: DataFrame, percent: int) -> DataFrame:
    """``near_duplicate_components`` where a doc_id has several texts: each text is a document, then ids join theirs."""
    named = saved(spark, documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_name("doc_id", "text")), "named-texts")
    texts = documents.where("doc_id is not null").select("text", row_name("doc_id", "text").alias("doc_id"))
    found = near_duplicate_components(spark, texts, percent).withColumnsRenamed({"doc_id": "name", "component_id": "group"}).distinct()
    found = saved(spark, named.where("doc_id is not null").distinct().join(found, "name"), "text-components")
    # Groups of texts are linked by the ids that have a text in both.
    links = found.where("n_shingles > 0").groupBy("doc_id").agg(F.min("group").alias("a"), F.collect_set("group").alias("groups"))
    labels = connected_components(spark, saved(spark, links.select("a", F.explode("groups").alias("b")).distinct(), "shared-id-links"))
    grouped = found.join(labels.withColumnRenamed("node", "group"), "group", "left").withColumn("component", F.coalesce("component", "group"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = grouped.where("n_shingles > 0").select("doc_id", "component").distinct().join(smallest, "component").select("doc_id", "component_id")
    sizes = _set_sizes(documents)
    return sizes.join(ids, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _set_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles) of every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(s) for _, _, data, offsets in text_slices(batch.column(0)) for s in _shingle_sets(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int64())], names=["doc_id", "n_shingles"])

    return documents.select("text", F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(count, "doc_id long, n_shingles long")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document at similarity 0.85; its smallest document is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_duplicate_components(spark, documents, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest doc_id; columns unchanged.

    Different texts that share a doc_id are documents of their own, and so are texts without one,
    which stay only where no document of their component has a doc_id. Of fully repeated rows one stays.
    """
    named = documents.select("text", row_name("doc_id", "text").alias("doc_id"))
    found = near_duplicate_components(spark, named).select(F.col("doc_id").alias("name"), "component_id").distinct()
    names = saved(spark, documents.select("doc_id", row_name("doc_id", "text")), "document-names")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "name"))
    kept = names.join(found, "name").groupBy("component_id").agg(first.alias("first")).select("first.name")
    kept = saved(spark, kept, "kept-documents")
    rows = documents.select(F.struct(*documents.columns).alias("row"), row_name("doc_id", "text"))
    return one_per_name(thinned(rows, kept, ["name"]).join(kept, "name", "left_semi"), names).select("row.*")
