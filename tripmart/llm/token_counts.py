"""Token counts of texts, from a cache that outlives the run.

A count is stored under the digest of its text, in a folder named by the digest of the tokenizer: its
file, library and version. A run hashes all texts, looks their digests up, encodes each distinct text that
is missing once, appends the new counts, and reads every row's count from the cache. Texts are
normalised only where no tokenizer tells the difference: null counts as empty.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bytetext import text_slices
from tripmart.llm.tables import maybe_among, saved
from tripmart.session import job_dir
from tripmart.sources.warehouse import path_exists

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
#: No more texts than this can each make up this fraction of all rows.
FREQUENT_TEXTS = 10_000
COUNTS = "digest binary, n_tokens bigint"


def _counter(library: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens as the library gives them: none added, nothing cut or padded."""
    if library == "sentencepiece":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(found) for found in model.encode_batch(texts, add_special_tokens=False)]


def _encoded(library: str, content: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or _counter(library, content)
            for begin, end, _, _ in text_slices(batch.column(0)):
                counts = count(batch.column(0).slice(begin, end - begin).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(begin, end - begin), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], COUNTS)


def token_counts(spark: SparkSession, documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``, repeated rows and null ids included.

    ``tokenizer`` is a file of the tokenizers library (.json) or of sentencepiece (.model), which the
    driver reads and sends along. ``cache`` is a folder that every executor reaches; it may be new, and
    several runs may add to it at once. Special strings in texts are treated as the library does by default.

    Most texts occur once and are encoded where they are read. Only those that a bounded filter takes
    for copies or known texts are brought together by digest first, one copy from each task.
    """
    library = LIBRARIES[os.path.splitext(tokenizer)[1]]
    with open(tokenizer, "rb") as file:
        content = file.read()
    name = hashlib.sha256(b"%s %s " % (library.encode(), version(library).encode()) + content).hexdigest()
    store = os.path.join(cache, f"tokenizer={name}")

    text = F.coalesce("text", F.lit(""))
    digested = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = saved(spark, digested.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    digests = rows.groupBy("digest").count()
    known = _stored(spark, store).select("digest")
    missing = saved(spark, digests.join(known, "digest", "left_anti"), "missing-digests")
    if not missing.isEmpty():
        texts = digested.select("text", "digest")
        if not known.isEmpty():
            texts = maybe_among(texts, missing, ["digest"], "missing").where("missing").drop("missing")
        # Sure to be missing and to occur once, unless it is among these.
        others = missing.where("count > 1").select("digest").unionByName(known)
        texts = maybe_among(texts, others, ["digest"], "checked")
        gathered = texts.where("checked").groupBy("digest").agg(F.any_value("text").alias("text"))
        gathered = gathered.join(missing, "digest", "left_semi").select("text", "digest")
        to_encode = texts.where("not checked").select("text", "digest").unionByName(gathered)
        to_encode.mapInArrow(_encoded(library, content), COUNTS).write.mode("append").parquet(store)
    counts = _stored(spark, store).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # Texts with at least one in so many rows get their count by broadcast, so that no task has to take all copies of one.
    often = digests.where(F.col("count") * FREQUENT_TEXTS >= rows.count()).select("digest")
    met = rows.join(F.broadcast(often.join(counts, "digest")), "digest", "left")
    rest = met.where("n_tokens is null").drop("n_tokens").join(counts, "digest")
    return met.where("n_tokens is not null").unionByName(rest).select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``, counted with a cache of its own."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, job_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
