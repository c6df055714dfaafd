"""Detection and removal of periodic runs: stretches of a text that repeat the same words over and over.

A run of period q is a stretch of at least 12 words and two periods in which
words q apart are equal, and which no neighbouring word continues. Runs are
found by seeds that are extended along diagonals (pairs of positions with the
same distance, the lag). A run of lag q holds at least max(12 - q, q) matching
pairs, so its lag alone fixes how long a seed may be: lags are taken in octaves,
each with an index of the longest k-grams that every run of the octave must
contain at a multiple of k. Only pairs of equal k-grams with a lag of the octave
are looked at, at most two per word and octave. For each lag a table holds how
far its diagonal is already covered, so that no stretch is extended twice.

A text is handled within one task and takes memory in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
# Seed length of the first octave, lags 1 to 7: these runs hold at least 6 pairs, and so a whole aligned seed.
FIRST_SEED = 3
FIRST_OCTAVE = 8
# Words compared at once while a seed is extended; doubles with each step.
FIRST_STEP = 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:long,length:long,period:long>>"


def _numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of longer grams: ``left`` and what starts ``shift`` words later in ``right``."""
    size = min(len(left), len(right) - shift)
    mixed = (left[:max(size, 0)] * MULTIPLIER) ^ right[shift:shift + max(size, 0)]
    mixed ^= mixed >> np.uint64(31)
    return mixed * MULTIPLIER


def _seed_pairs(grams: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, lag) of equal k-grams, the first at a multiple of k, with a lag from ``low`` to below ``high``."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    fresh = np.empty(len(ranked), dtype=bool)
    fresh[0], fresh[1:] = True, ranked[1:] != ranked[:-1]
    if fresh.all():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    group = np.cumsum(fresh) - 1
    # The index: one ascending number per occurrence, grams first, positions second.
    index = group * np.int64(len(grams) + high) + order
    of = np.empty(len(grams), np.int64)
    of[order] = group
    anchors = np.arange(0, len(grams), k)
    place = of[anchors] * np.int64(len(grams) + high) + anchors
    first, last = np.searchsorted(index, place + low), np.searchsorted(index, place + high)
    counts = last - first
    anchor = np.repeat(anchors, counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return anchor, order[np.repeat(first, counts) + within] - anchor


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two views of equal length agree."""
    done, step = 0, FIRST_STEP
    while done < len(a):
        same = a[done:done + step] == b[done:done + step]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return done


def _prime_factors(n: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return found + [n] * (n > 1)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    text = _numbered(words)
    ones = text.astype(np.uint64) + np.uint64(1)
    twos = _joined(ones, ones, 1)
    grams, k, low, high = _joined(twos, ones, 2), FIRST_SEED, 1, FIRST_OCTAVE
    fours = _joined(twos, twos, 2)
    covered: dict[int, int] = {}
    runs: list[tuple[int, int, int]] = []
    # The end and period of the farthest run found at each word, to pass over multiples of its period.
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    while low <= n // 2 and len(grams):
        starts, lags = _seed_pairs(grams, k, low, high)
        if k > FIRST_SEED and not len(starts) and len(np.unique(grams)) == len(grams):
            break  # without a repeated k-gram there are no longer ones either
        known = (run_end[starts] >= starts + lags + k) & (lags % run_period[starts] == 0) & (lags > run_period[starts])
        for i, lag in zip(starts[~known].tolist(), lags[~known].tolist()):
            if covered.get(lag, 0) > i:
                continue
            ahead = _agreeing(text[i:n - lag], text[i + lag:])
            if not ahead:
                continue
            back = _agreeing(text[:i][::-1], text[lag:i + lag][::-1])
            start, length = i - back, back + ahead + lag
            covered[lag] = i + ahead
            if length < max(LEAST_WORDS, 2 * lag):
                continue
            period = text[start:start + lag]
            if any((period == np.roll(period, lag // factor)).all() for factor in _prime_factors(lag)):
                continue  # a multiple of a shorter period
            runs.append((start, length, lag))
            farther = run_end[start:start + length] < start + length
            run_end[start:start + length][farther] = start + length
            run_period[start:start + length][farther] = lag
        if k == FIRST_SEED:
            grams, k = fours, 4
        else:
            grams, k = _joined(grams, grams, k), 2 * k
        low, high = 2 * k, 4 * k
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with only the first period of each run, its words joined by one space."""
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [word for word, dropped in zip(words, np.cumsum(gone[:-1]).tolist()) if not dropped]
    return b" ".join(words)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs, texts = [], []
        for text in batch["text"]:
            words = (text or b"").split()
            found = find_runs(words)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            texts.append(collapse(words, found).decode())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": texts})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: doc_id, runs (start, length, period) and the text without repeats.

    Words are what lies between ASCII white space, taken as they are; positions
    count words from 0. ``collapsed`` keeps the first period of each run and
    joins the remaining words by one space. Null and empty texts have no runs
    and collapse to an empty text. Every row gives one row, repeated rows and
    rows without an id too; other columns are not read.
    """
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one and digests of all runs and of the collapsed text.

    Among equally long runs the one with the smallest start, then period, is
    shown. ``exponent_milli`` is a thousand times its length over its period.
    Documents without runs have nulls there and the digest of an empty list.
    """
    longest = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] > best["length"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = collapse_runs(docs).withColumn("longest", F.when(F.size("runs") > 0, longest))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
