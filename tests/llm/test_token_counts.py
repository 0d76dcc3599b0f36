"""Token counts against the libraries themselves, and what a second run still encodes."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from tripmart.llm.token_counts import COUNTS, token_counts

FILES = os.environ["TOKENIZER_DIR"]


def counted_plainly(file: str, text: str) -> int:
    path = os.path.join(FILES, file)
    if file.endswith(".model"):
        return len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    return len(tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False))


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library_and_only_new_texts_are_encoded(spark, scratch, odd_texts, file):
    # Made-up rows; the control strings stand in the texts as users might paste them.
    rows = [*odd_texts, (30, "</s><|endoftext|> ok"), (31, "a\0b  c\n"), (30, "</s><|endoftext|> ok"), (32, "lang " * 200_000)]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id int, text string, digest int").repartition(4)
    want = sorted((str(i), len((text or "").encode()), counted_plainly(file, text or "")) for i, text in rows)

    def run(frame):
        return sorted((str(r[0]), r[1], r[2]) for r in token_counts(spark, frame, os.path.join(FILES, file), scratch).collect())

    def stored():
        return spark.read.schema(COUNTS).parquet(scratch).count()

    few = documents.where("doc_id < 3 or doc_id is null")
    assert run(few) == sorted(w for w in want if w[0] in ("0", "1", "2", "None"))
    assert stored() == len({text for i, text in rows if i is None or i < 3})
    assert run(documents) == want and stored() == len({text or "" for _, text in rows})
    assert run(documents) == want and stored() == len({text or "" for _, text in rows})


def test_no_documents_give_no_rows(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(spark, documents, os.path.join(FILES, "piece_bpe_32k.model"), scratch).collect() == []
