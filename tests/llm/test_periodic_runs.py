"""Periodic runs against a plain search over all periods, on made-up words."""

from __future__ import annotations

import hashlib
import random

from tripmart.llm.periodic_runs import periodic_runs, run_digests


def runs_by_comparing(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at - start >= period and at + period - start >= 12:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", " ".join(["no"] * 11), " ".join(["yes"] * 12)]
    for n in range(120):
        letters = rng.choice(["ab", "abc", "é xy"])
        inner = [rng.choice(letters) for _ in range(rng.randint(1, 4))]
        period = (inner * 40)[: rng.randint(1, 45)] + [rng.choice(letters)] * rng.randint(0, 2)
        words = [rng.choice(letters) for _ in range(rng.randint(0, 20))] + (period * 60)[: rng.randint(0, 160)]
        if n % 3 == 0 and words:
            words[rng.randrange(len(words))] = "other"
        texts.append(rng.choice(["", "\n"]) + rng.choice([" ", "  ", "\r\n", "\x0b"]).join(words))
    line = [f"word{rng.randrange(300)}" for _ in range(9_000)]
    return [*texts, " ".join(line * 11 + line[:500])]  # longer than one slice of bytes


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i if i % 7 else None, text, "extra", i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, runs string, n_words int").repartition(3)
    got = sorted((r["collapsed"], r["n_words"], [tuple(run) for run in r["runs"]]) for r in periodic_runs(documents).collect())
    want, digests = [], []
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        runs = runs_by_comparing(words) if len(words) < 1000 else [(0, len(words), 9000)]
        want.append((collapsed_text(words, runs), len(words), runs))
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        figures = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        shas = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, want[-1][0])]
        digests.append((i if i % 7 else None, len(runs), *figures, *shas))
    assert got == sorted(want) and sum(len(runs) for _, _, runs in want) > 300
    assert sorted(map(repr, digests)) == sorted(repr(tuple(r)) for r in run_digests(documents).collect())


def test_no_documents_give_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
