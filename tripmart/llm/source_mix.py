"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents lie end to end in shuffled order and are cut into blocks of equal word
counts. The mix is a row of slots of one block each: the van der Corput permutation maps slots
to points, the points run through the cumulative slot counts of the sources, and the slots of
each source, ranked, read its blocks in turn. Every stretch of the mix so holds the sources
near their weights, and the whole mix holds them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import one_per_name, row_name, running_total, saved

BLOCK_WORDS = 512
#: Weights given to the sources in their order, over and over.
WEIGHTS = (5, 2, 1)
#: Words of the mix in relation to the words there are.
SHARE = 1.5
#: Most times that any document is taken.
MOST_REPEATS = 2
_WORD = r"[^\x20\x09-\x0D]+"
#: A word with the space behind it, and the first one also with the space before it.
_SPACED_WORD = rf"(?:^[\x20\x09-\x0D]+)?{_WORD}[\x20\x09-\x0D]*"
_PARTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, rank, source_size, target) from (source, source_size).

    The words of the mix are shared out by weight. A source stops at ``repeats`` times its
    size, and what it leaves is shared among the others by weight.
    """
    every = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    before = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weights_left)
    target = F.least("most", F.max("level").over(every) * F.col("weight"))
    return level.withColumn("target", F.greatest(target, F.lit(0.0))).select("source", "rank", "source_size", "target")


def mix_slots(spark: SparkSession, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """(slot, rank, block, first, until): which words of which source each slot of the mix takes.

    Slots are unique and give the order of the mix; their numbers may have gaps.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    rounds = F.floor(wanted / size)
    plan = (
        targets.where("source_size > 0")
        .select("rank", "source_size", F.ceil(size / block).alias("blocks"), rounds.alias("rounds"), (wanted - rounds * size).alias("rest"))
        .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block))
        .withColumn("low", F.sum("slots").over(Window.orderBy("rank")) - F.col("slots"))
    )
    plan = saved(spark, plan.where("slots > 0"), "mix-plan")
    total = plan.agg(F.sum("slots")).first()[0] or 0
    cell = max(1, total // _PARTS)
    cells = plan.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("low") + F.col("slots") - 1) / cell))))
    points = spark.range(total).select(F.col("id").alias("point"), F.floor(F.col("id") / cell).alias("cell"))
    digits = F.reverse(F.lpad(F.bin("point"), max(1, (total - 1).bit_length()), "0"))
    placed = (
        points.join(cells, "cell").where("point >= low and point < low + slots")
        .withColumn("slot", F.conv(digits, 2, 10).cast("long")).withColumn("part", F.floor(F.col("slot") / 65536)).withColumn("one", F.lit(1))
    )
    turn = running_total(placed, "rank", "part", ["slot"], "one", "turn")
    block_of = F.col("turn") % F.col("blocks")
    ends = F.when(F.col("turn") >= F.col("rounds") * F.col("blocks"), F.col("rest")).otherwise(F.col("source_size"))
    return turn.withColumn("block", block_of).select("slot", "rank", "block", (F.col("block") * block).alias("first"), F.least((F.col("block") + 1) * block, ends).alias("until"))


def mix_sources(spark: SparkSession, documents: DataFrame, block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents' places and the pieces of the mix, for rows of (doc_id, source, text).

    Places: doc_id, name (of the row), rank, size (words), source_size, target and start, where the document begins
    in its source's order; a document is named by rank and start. Pieces: slot, rank, start and
    the words first to until (exclusive) of the document that the slot takes. Null and empty texts
    have no words and no pieces; documents without a source are a source of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sized = saved(spark, documents.select("doc_id", "source", row_name("doc_id", "source", "text"), size.alias("size")), "mix-sizes")
    targets = saved(spark, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    shuffled = F.xxhash64(F.lit(5), "name")
    ranked = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
        .withColumn("shuffled", shuffled).withColumn("part", F.pmod("shuffled", F.lit(_PARTS)))
    )
    places = running_total(ranked, "rank", "part", ["shuffled", "doc_id", "size", "name"], "size", "start")
    places = saved(spark, places.select("doc_id", "name", "rank", "size", "source_size", "target", "start"), "mix-places")
    blocks = places.where("size > 0").select(
        "rank", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block")
    )
    slots = mix_slots(spark, targets, block).withColumnsRenamed({"first": "low", "until": "high"})
    first = F.greatest(F.col("low") - F.col("start"), F.lit(0))
    until = F.least(F.col("high") - F.col("start"), "size")
    pieces = blocks.join(slots, ["rank", "block"]).select("slot", "rank", "start", first.alias("first"), until.alias("until")).where("first < until")
    return places, pieces


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    places, pieces = mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    taken = pieces.groupBy("rank", "start").agg(F.sum(F.col("until") - F.col("first")).alias("taken")).withColumn("size", F.lit(1))
    words = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return places.join(taken.drop("size"), ["rank", "start"], "left").select("doc_id", "size", "source_size", "target", words.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The text of the mix: a row for each piece of a document that a slot takes, repeats included.

    ``text`` is the piece, with the space between and behind its words; the other columns are
    those of its document, without any named slot or start. The mix is read in the order of ``slot`` and, within a slot, ``start``.
    """
    places, pieces = mix_sources(spark, documents)
    places = places.where("size > 0").select("rank", "start", "name")
    taken = places.join(pieces, ["rank", "start"]).groupBy("name").agg(F.collect_list(F.struct("slot", "start", "first", "until")).alias("pieces"))
    taken = saved(spark, taken, "mix-pieces")
    others = F.struct(*[c for c in documents.columns if c not in ("text", "slot", "start")])
    rows = documents.select(others.alias("row"), "text", row_name("doc_id", "source", "text")).join(taken, "name")
    cut = lambda words, p: F.array_join(F.slice(words, (p["first"] + 1).cast("int"), (p["until"] - p["first"]).cast("int")), "")
    # The array of one element has the text split once, not once for each piece.
    split = F.array(F.regexp_extract_all("text", F.lit(_SPACED_WORD), F.lit(0)))
    each = F.transform(split, lambda words: F.transform("pieces", lambda p: F.struct(p["slot"].alias("slot"), p["start"].alias("start"), cut(words, p).alias("text"))))
    mixed = one_per_name(rows, places).select("row", F.explode(F.flatten(each)).alias("piece"))
    return mixed.select("row.*", "piece.*").select(*[c for c in documents.columns if c not in ("slot", "start")], "slot", "start")
