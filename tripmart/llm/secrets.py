"""Secrets in text: known forms by pattern, others by how random their characters run.

Two character Markov models, one of random strings and one of ordinary words and identifiers,
are counted from labelled samples. The random sample is drawn anew, beside the secrets of known forms, so what
counts as random does not hang on the table at hand. A long token that no pattern covers is reported if the
random model explains its characters far better (log-likelihood ratio).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import doc_key, saved, text_tag

_VALUE = "[A-Za-z0-9+/_.=-]+"
#: Known forms, in the order in which they are listed at equal starts.
PATTERNS = {
    "assign": rf"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({_VALUE})""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
LEAST_VALUE = 8
RANDOM = "random"
_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
_WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9_-]{4,19}(?![A-Za-z0-9+/_=-])"
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_STATES = len(_ALPHABET) + 1
#: Part of each state's probability that is spread evenly over all next characters.
_UNSEEN = 0.05
#: Nats by which the random model must win.
LEAST_RATIO = 10.0
#: Ordinary words and names that the model always learns from, beside those of the documents.
ORDINARY = """the and that with from this have will when what where their there which would about after before between
through every other first second under because against during without another should people number water right place
great small large world school house thing think great little still follow change picture again animal point mother answer
study letter report question because information government international development management university system
getUserName setMaxValue isEmpty toString createNewSession HttpRequestHandler readFile writeOutput parseInput maxRetries
user_name file_path start_date end_time total_amount column_index row_count is_valid default_value config_file log_level
version2 utf8 python3 sha256 base64 int32 float64 x86 mp3 page12 room101 2023 2024 1999 2001 1000 12345 100 2010 1985 05 31
README TODO HTTP URL JSON SELECT FROM WHERE GROUP ORDER MAX MIN NULL TRUE FALSE DEFAULT VALUE WARNING ERROR INFO DEBUG"""
#: Random strings that the model always learns from.
RANDOM_SAMPLES = 5000
#: About as many documents give the sample of ordinary words.
SAMPLE_DOCUMENTS = 2000


def learn_transitions(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of each pair of neighbouring characters, from rows of (token, is_random).

    None unless both kinds are there. Characters other than letters and digits are one state.
    """
    pair = F.transform(F.sequence(F.lit(2), F.length("token")), lambda i: F.substring("token", i - 1, F.lit(2)))
    pairs = samples.where(F.length("token") > 1).select("is_random", F.explode(pair).alias("pair"))
    state = lambda at: F.instr(F.lit(_ALPHABET), F.substring("pair", at, 1))
    counts = [[[0] * _STATES for _ in range(_STATES)] for _ in range(2)]
    for row in pairs.groupBy("is_random", state(1).alias("a"), state(2).alias("b")).count().collect():
        counts[row["is_random"]][row["a"]][row["b"]] = row["count"]
    if not all(any(map(any, kind)) for kind in counts):
        return None
    share = lambda row, b: (1 - _UNSEEN) * row[b] / sum(row) + _UNSEEN / _STATES if any(row) else 1 / _STATES
    # Slashes, dashes and the like join words as well as random parts: they speak for neither side.
    return [math.log(share(counts[1][a], b) / share(counts[0][a], b)) if a and b else 0.0 for a in range(_STATES) for b in range(_STATES)]


def randomness(token: str, transitions: list[float]) -> F.Column:
    """Summed log-likelihood ratio of a token column."""
    table = F.split(F.lit(",".join(map(repr, transitions))), ",").cast("array<double>")
    state = lambda i: F.instr(F.lit(_ALPHABET), F.substring(token, i, F.lit(1)))
    step = lambda total, i: total + F.element_at(table, state(i - 1) * _STATES + state(i) + 1)
    return F.when(F.length(token) > 1, F.aggregate(F.sequence(F.lit(2), F.length(token)), F.lit(0.0), step)).otherwise(0.0)


def _matches(documents: DataFrame) -> DataFrame:
    """(doc_key, tag, kind, start, end, found) of every match of every pattern, in code points.

    The gaps between matches come from splitting the text; running sums give the places.
    """
    hits = [
        F.when(
            F.col("text").rlike(pattern),
            F.struct(F.lit(kind).alias("kind"), F.transform(F.split("text", pattern, -1), F.length).alias("gaps"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found")),
        )
        for kind, pattern in {**PATTERNS, RANDOM: _TOKEN}.items()
    ]
    hits = documents.select(doc_key(), text_tag(), F.explode(F.array_compact(F.array(*hits))).alias("hit"))
    each = F.arrays_zip(F.slice("hit.gaps", F.lit(1), F.size("hit.found")).alias("gap"), F.col("hit.found").alias("found"))
    each = hits.select("doc_key", "tag", "hit.kind", F.posexplode(each).alias("n", "m")).select("doc_key", "tag", "kind", "n", F.col("m.gap").alias("gap"), F.col("m.found").alias("found"))
    so_far = Window.partitionBy("doc_key", "tag", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return each.distinct().withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).drop("gap", "n")


def secret_spans(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_key, tag, spans) of the documents with secrets; spans are (start, place, kind, end) in order.

    Starts and ends count code points. ``tag`` tells different texts of one doc_id apart. Matches
    do not overlap within a kind; random tokens overlap no known form. Null texts hold nothing.
    """
    value = F.regexp_extract("found", PATTERNS["assign"], 2)
    matches = saved(spark, _matches(documents).where((F.col("kind") != "assign") | (F.length(value) >= LEAST_VALUE)), "secret-matches")
    known, tokens = matches.where(F.col("kind") != RANDOM), matches.where(F.col("kind") == RANDOM)

    keep = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    plain = documents.where((F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(keep * (1 << 30))) & F.col("text").isNotNull())
    for pattern in PATTERNS.values():
        plain = plain.where(~F.col("text").rlike(pattern))
    # Tokens long enough to be judged are no examples of ordinary ones, or unlabelled keys would teach that they are.
    words = plain.select(F.explode(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).alias("token"))
    words = words.unionByName(spark.range(1).select(F.explode(F.split(F.lit(ORDINARY), r"\s+")).alias("token")))
    random = known.select(F.when(F.col("kind") == "assign", value).otherwise(F.col("found")).alias("token"))
    drawn = spark.range(RANDOM_SAMPLES).select(F.regexp_replace(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), "[+/=]", "").alias("token"))
    samples = [kind.distinct().withColumn("is_random", F.lit(n)) for n, kind in enumerate((words, random.unionByName(drawn)))]
    transitions = learn_transitions(samples[0].unionByName(samples[1]))
    tokens = tokens.where(randomness("found", transitions) >= LEAST_RATIO) if transitions else tokens.limit(0)

    kinds = [*PATTERNS, RANDOM]
    place = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    spans = known.unionByName(tokens).groupBy("doc_key", "tag").agg(F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "kind", "end"))).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != RANDOM)
    free = lambda s: (s["kind"] != RANDOM) | ~F.exists(base, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    return spans.withColumn("spans", F.filter("spans", free))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = saved(spark, secret_spans(spark, documents), "secret-spans")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("spans", lambda s: s["kind"] != RANDOM))
    return (
        documents.select("doc_id", doc_key(), text_tag()).join(found, ["doc_key", "tag"], "left").withColumn("spans", spans)
        .select("doc_id", *map(count, PATTERNS), F.sha2(base, 256).alias("base_sha256"), listed("spans").alias("spans"))
    )


def without_secrets(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents in which no secret was found, columns unchanged."""
    found = saved(spark, secret_spans(spark, documents).select("doc_key", "tag"), "secret-documents")
    rows = documents.select(F.struct(*documents.columns).alias("row"), doc_key(), text_tag())
    return rows.join(found, ["doc_key", "tag"], "left_anti").select("row.*")
