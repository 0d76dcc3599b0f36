"""From raw documents to a training mix: quality, near duplicates, benchmark passages, secrets, source weights.

Every stage takes (spark, documents, folder) and works on all that the stage before it kept.
All but the last return the columns of documents unchanged; the last returns the text of the mix in
pieces, with ``slot`` and ``start`` for their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.decontamination import without_benchmark_passages
from tripmart.llm.near_duplicates import without_near_duplicates
from tripmart.llm.quality import good_documents
from tripmart.llm.secrets import without_secrets
from tripmart.llm.source_mix import mixed_documents
from tripmart.llm.tables import saved

STAGES = [
    ("quality", good_documents),
    ("near duplicates", lambda spark, documents, folder: without_near_duplicates(spark, documents)),
    ("benchmark passages", without_benchmark_passages),
    ("secrets", lambda spark, documents, folder: without_secrets(spark, documents)),
    ("source mix", lambda spark, documents, folder: mixed_documents(spark, documents)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's documents; each stage's output is written and read again."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = saved(spark, stage(spark, documents, folder), f"corpus-{name.replace(' ', '-')}")
    return documents
