"""Small made-up tables for the text and vector operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: copies, near copies, shared passages, one character over and over, null and empty."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    a, b, c = ([word() for _ in range(n)] for n in (300, 150, 90))
    near = a[:150] + ["changed"] + a[151:]
    texts = [a, a, near, b + a[40:120], c + a[60:110], c, ["x" * 1500], b[:4], ["Ab"] * 400, b[:12]]
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return [*rows, (1, " ".join(a)), (20, None), (21, ""), (22, " \n"), (None, " ".join(a[:90])), (23, "!?"), (24, " ".join(a).upper())]
