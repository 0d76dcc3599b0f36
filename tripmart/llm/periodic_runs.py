"""Stretches of a text that repeat themselves at once, such as a phrase written ten times over.

A run is a stretch of words in which every word equals the one a period further on, at least two
periods long and not to be extended. Runs of up to five words a period are read off by comparing
neighbours. Longer periods are found at dyadic scales of t = 2, 4, 8, ... words: a word is selected if
the smallest hash of its next t + 1 grams of t words is that of the first or the last, so the choice
follows from the 2t words ahead of it alone, and equal stretches are selected at equal places. Two
selected words with equal 2t words ahead propose their distance as a period. Grams inside runs of
at most t / 3 words a period are left out, as they would all be selected; two such runs that touch
propose the periods by which the first falls on the second. Every proposal is extended both ways as far as
the words agree, by comparing hashes of 1, 2, 4, ... words, and kept if that gives two periods.

One of both kinds of proposal exists for every run whose period is 3t to 6t words, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.bytetext import NOT_SPACE, SpanHashes, lists, mix, ranges, text_slices, words

#: Periods below this are found by comparing every word with those up to so many words ahead.
SHORT_PERIODS = 6
#: Shortest run that is reported, in words.
LEAST_WORDS = 12
NEVER = np.uint64(2**64 - 1)
OUTPUT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint, collapsed string"


class _Words:
    """The words of several texts, laid end to end, with hashes of every 1, 2, 4, ... words in a row."""

    def __init__(self, codes: np.ndarray, first: np.ndarray) -> None:
        sizes = np.diff(first)
        self.start, self.end = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
        self.grams = [codes]
        while 2 << len(self.grams) - 1 <= sizes.max(initial=0):
            half, size = self.grams[-1], 1 << len(self.grams) - 1
            whole = np.zeros(len(codes), np.uint64)
            whole[:-size] = mix(half[:-size] * np.uint64(0x9E3779B97F4A7C15) + half[size:])
            self.grams.append(whole)

    def agreeing(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree before, and from, two places of one text (left < right)."""
        before, after = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.grams))):
            size, grams = 1 << level, self.grams[level]
            at = np.flatnonzero(right + after + size <= self.end[right])
            after[at[grams[left[at] + after[at]] == grams[right[at] + after[at]]]] += size
            at = np.flatnonzero(left - before - size >= self.start[left])
            before[at[grams[left[at] - before[at] - size] == grams[right[at] - before[at] - size]]] += size
        return before, after


def _kept(runs: np.ndarray) -> np.ndarray:
    """Distinct rows of (start, end, period), with the smallest period of every stretch."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _short_runs(text: _Words) -> np.ndarray:
    found, codes = [np.zeros((0, 3), np.int64)], text.grams[0]
    for period in range(1, min(SHORT_PERIODS, len(codes))):
        same = np.zeros(len(codes) - period + 2, np.int8)
        same[1:-1] = (codes[period:] == codes[:-period]) & (text.end[period:] == text.end[:-period])
        steps = np.diff(same)
        start, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        long = end - start >= period
        found.append(np.column_stack([start[long], end[long] + period, np.full(long.sum(), period)]))
    return np.concatenate(found)


def _selected_pairs(text: _Words, runs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected words, 3 to 6 times 2 ** level apart, with equal words ahead."""
    size, n = 1 << level, len(text.end)
    inner = runs[(runs[:, 2] * 3 <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, inner[:, 0], 1)
    np.add.at(covered, inner[:, 1] - size + 1, -1)
    value = np.where(np.cumsum(covered[:-1]) > 0, NEVER, text.grams[level])
    places = np.arange(max(0, n - 2 * size + 1))
    least = value.copy()
    for step in (1 << k for k in range(level)):
        least[:-step] = np.minimum(least[:-step], least[step:])
    first, last = value[places], value[places + size]
    least = np.minimum(least[places], last)
    places = places[(least != NEVER) & ((first == least) | (last == least)) & (places + 2 * size <= text.end[places])]
    ahead = text.grams[level + 1][places]
    order = np.argsort(ahead, kind="stable")
    places, ahead = places[order], ahead[order]
    left, right, step, at = [], [], 1, np.arange(len(places))
    while len(at := at[at + step < len(places)]):
        away = places[at + step] - places[at]
        near = (ahead[at + step] == ahead[at]) & (away < 6 * size) & (text.end[places[at + step]] == text.end[places[at]])
        at = at[near]
        far = at[away[near] >= 3 * size]
        left.append(places[far])
        right.append(places[far + step])
        step += 1
    return np.concatenate([*left, at]), np.concatenate([*right, at])


def _touching_pairs(text: _Words, runs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Places by which one run of a small period falls on the next, 3 to 6 times 2 ** level further on."""
    size = 1 << level
    inner = runs[(runs[:, 2] * 3 <= size) & (runs[:, 1] - runs[:, 0] >= 3 * size - 1)]
    one, two = inner[:-1], inner[1:]
    touch = (one[:, 1] >= two[:, 0]) & (one[:, 2] == two[:, 2]) & (text.end[one[:, 0]] == text.end[two[:, 0]])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (start, end, period), (next_start, next_end, _) in zip(one[touch], two[touch], strict=True):
        grams = text.grams[int(period - 1).bit_length()]
        at, next_at = (grams[s : s + period].argmin() + s for s in (start, next_start))
        if grams[at] == grams[next_at]:
            apart = np.arange(3 * size + (next_at - at - 3 * size) % period, min(6 * size, end - start + 1, next_end - next_start + 1), period)
            left.append(np.full(len(apart), end - period))
            right.append(end - period + apart)
    return np.concatenate(left), np.concatenate(right)


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs as rows of (start, end, period), ordered; ``first`` has each text's first word and the total."""
    text = _Words(codes, first)
    runs = _kept(_short_runs(text))
    for level in range(1, len(text.grams) - 1):
        pairs = [_selected_pairs(text, runs, level), _touching_pairs(text, runs, level)]
        left, right = (np.concatenate(side) for side in zip(*pairs, strict=True))
        before, after = text.agreeing(left, right)
        twice = before + after >= right - left
        found = np.column_stack([left - before, right + after, right - left])[twice]
        runs = _kept(np.concatenate([runs, found]))
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(LEAST_WORDS, 2 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words, without those after the first period of a run, joined by one space."""
    repeated = np.zeros(len(start) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
    row = np.searchsorted(first, kept, side="right") - 1
    spaced = np.r_[row[1:] == row[:-1], np.zeros(min(1, len(row)), bool)]
    sizes = end[kept] - start[kept] + spaced
    out = np.r_[data, np.uint8(32)][ranges(start[kept], sizes)]
    out[np.cumsum(sizes)[spaced] - 1] = 32
    ends = np.cumsum(np.bincount(row, weights=sizes, minlength=len(first) - 1)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(out)).cast(pa.string())


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, stop, data, offsets in text_slices(batch.column(0)):
            start, end, first = words(data, offsets, NOT_SPACE)
            runs = find_runs(SpanHashes(data)(start, end), first)
            row = np.searchsorted(first, runs[:, 0], side="right") - 1
            fields = [pa.array(runs[:, 0] - first[row]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
            found = lists(pa.StructArray.from_arrays(fields, ["start", "length", "period"]), np.bincount(row, minlength=stop - begin))
            collapsed = _collapsed(data, start, end, first, runs)
            others = [column.slice(begin, stop - begin) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([found, pa.array(np.diff(first)), collapsed, *others], names=["runs", "n_words", "collapsed", *batch.schema.names[1:]])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``documents``, repeated rows included.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists start, length and
    period in words, by start, then period; ``collapsed`` is the text with the first period of each run
    only, its words joined by one space. A null or empty text has no runs and collapses to an empty one.
    Only doc_id, which may be null, and text are read, so other columns may have any name. A text is
    worked on as a whole, with about 30 bytes of memory for each byte of it.
    """
    return documents.select("text", "doc_id").mapInArrow(_runs_of_texts, f"{OUTPUT}, doc_id {documents.schema['doc_id'].dataType.simpleString()}").select("doc_id", "n_words", "runs", "collapsed")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    return periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

