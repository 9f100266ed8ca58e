"""Passages that repeat themselves back to back, found exactly in whole texts.

A run is a stretch of words that a period carries through: each word equals the one a
period before it.  Loops of a text generator, stuck templates and pasted tables show up as
runs of many periods.

Every run ends with a square, two equal halves as long as its period, and the suffixes that
begin at these halves agree for exactly one period.  In the suffix array of the words they
therefore lie on both sides of a boundary whose common prefix is the period.  So for each such
boundary the suffixes of the smaller side are moved by the common prefix, in both directions,
and looked up in the inverse suffix array: a square ends a run where the moved suffix lies on
the other side.  Rotating the square to the left, for as long as the period holds, gives the run.

All texts of a chunk share one suffix array; a word counts as different in different texts,
so no match crosses texts.  Suffixes are compared as words, not as hashes of passages, so
regular texts can't deceive the search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import Chunk, Words, byte_table, chunks, covered, mix, runs, span_hashes, text_udf

#: Everything but ASCII white space.
WORD_BYTES = byte_table((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
#: A run has at least this many words and periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Values compared or looked up at once, which bounds memory.
BLOCK = 1 << 18

REPORT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_array(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``values`` in order, and each suffix's place in that order.

    Prefix doubling: suffixes equal in their first words are told apart by the places of the
    suffixes that follow those words.  Only suffixes that still tie are sorted again.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    place = np.zeros(n, np.int64)
    keys, slots, known = values[order], np.arange(n), 1
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        place[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        tied = order[slots]
        after = tied + known
        following = np.where(after < n, place[np.minimum(after, n - 1)], -1)
        keys = place[tied] * (n + 1) + following + 1
        by = np.argsort(keys, kind="stable")
        order[slots], keys = tied[by], keys[by]
        known *= 2
    return order, place


def agreement(values: np.ndarray, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """For how many words the texts from ``left`` and ``right`` on agree, forwards or backwards.

    ``left`` is smaller than ``right`` in each pair, so that only one of them can leave the text.
    """
    padded = np.concatenate([[-1], values, [-1]])
    length, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 4
    while len(active):
        reach = (length[active][:, None] + np.arange(width)) * step + 1
        one, other = (padded[np.clip(at[active][:, None] + reach, 0, len(padded) - 1)] for at in (left, right))
        same = one == other
        agreed = np.where(same.all(1), width, same.argmin(1))
        length[active] += agreed
        active = active[agreed == width]
        width = min(2 * width, max(4, BLOCK // max(len(active), 1)))
    return length


def common_prefixes(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The number of words that each suffix in ``order`` shares with the one before it.

    A suffix whose preceding word equals that of its neighbour shares one word less than the
    suffix that begins at the preceding word, so only the others are compared.
    """
    n = len(values)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = values[at[follows] - 1] == values[before[follows] - 1]
    compared = np.flatnonzero(~follows)
    pairs = compared[before[compared] >= 0]
    reach = np.zeros(n, np.int64)
    reach[pairs] = agreement(values, np.minimum(pairs, before[pairs]), np.maximum(pairs, before[pairs]), 1)
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return (reach[last] + last - at)[order]


def _sides(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each boundary with a common prefix, and where the suffixes that share it begin and end."""
    begin, end = np.zeros(len(depths), np.int64), np.full(len(depths), len(depths))
    open_depths, open_at = [-1], [0]
    for at, depth in enumerate(depths.tolist()):
        while open_depths[-1] > depth:
            open_depths.pop()
            end[open_at.pop()] = at
        if depth:
            begin[at] = open_at[-1]
            open_depths.append(depth)
            open_at.append(at)
        else:
            open_at[0] = at
    at = np.flatnonzero(depths)
    return at, begin[at], end[at]


def _run_ends(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a square ends that no word continues, and its period, for squares longer than two periods."""
    order, place = suffix_array(values)
    depths = common_prefixes(values, order)
    middle, begin, end = _sides(depths)
    left = middle - begin <= end - middle
    first, size = np.where(left, begin, middle), np.where(left, middle - begin, end - middle)
    far, far_end = np.where(left, middle, begin), np.where(left, end, middle)
    total = np.append(0, np.cumsum(size))
    ends, periods, done = [], [], 0
    while done < len(size):
        stop = max(done + 1, int(np.searchsorted(total, total[done] + BLOCK, "right")) - 1)
        part = np.repeat(np.arange(done, stop), size[done:stop])
        suffix = order[first[part] + np.arange(len(part)) - (total[part] - total[done])]
        period = depths[middle[part]]
        for moved in (suffix + period, suffix - period):
            inside = (moved >= 0) & (moved < len(values))
            there = place[np.where(inside, moved, 0)]
            start = np.minimum(suffix, moved)
            found = inside & (there >= far[part]) & (there < far_end[part]) & (start > 0)
            start, q = start[found], period[found]
            longer = values[start - 1] == values[start - 1 + q]
            ends.append((start + 2 * q)[longer])
            periods.append(q[longer])
        done = stop
    return np.concatenate([*ends, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def find_runs(values: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``values``, by start, then period.

    Squares of a multiple of the smallest period end where the run ends.  So at each end the
    smallest period is taken first, and its run removes all squares that lie inside it.
    """
    end, period = _run_ends(values)
    by = np.lexsort((period, end))
    end, period, found = end[by], period[by], []
    while len(end):
        head = np.flatnonzero(np.diff(end, prepend=-1))
        e, q = end[head], period[head]
        length = 2 * q + agreement(values, e - 2 * q - 1, e - q - 1, -1)
        whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.stack([e - length, length, q], 1)[whole])
        outside = 2 * period > np.repeat(length, np.diff(np.append(head, len(end))))
        end, period = end[outside], period[outside]
    rows = np.concatenate([*found, np.zeros((0, 3), np.int64)])
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(chunk: Chunk, words: Words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by single spaces."""
    starts, ends = words.starts[kept], words.ends[kept]
    taken = covered(starts, ends - starts, len(chunk.data))
    gaps = ends[ends < chunk.offsets[words.text_of()[kept] + 1]]
    spaced = chunk.data.copy()
    spaced[gaps], taken[gaps] = 0x20, True
    bounds = np.append(0, np.cumsum(taken))[chunk.offsets].tolist()
    raw = spaced[taken].tobytes()
    return [raw[a:b].rstrip(b" ") for a, b in zip(bounds, bounds[1:])]


def _report(texts: pa.Array) -> pa.Array:
    found, counts, collapsed = [], [], []
    for chunk in chunks(texts):
        words = runs(WORD_BYTES[chunk.data], chunk.offsets)
        text_of = words.text_of()
        keys = mix(span_hashes(chunk.data, words.starts, words.ends) + text_of.astype(np.uint64))
        rows = find_runs(np.unique(keys, return_inverse=True)[1])
        dropped = covered(rows[:, 0] + rows[:, 2], rows[:, 1] - rows[:, 2], len(keys))
        collapsed += _collapsed(chunk, words, ~dropped)
        owner = text_of[rows[:, 0]]
        counts.append(np.bincount(owner, minlength=len(chunk)))
        rows[:, 0] -= words.offsets[owner]
        found.append(rows)
    rows = np.concatenate([*found, np.zeros((0, 3), np.int64)])
    ends = np.append(0, np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), structs), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def repetition(text: Column | str) -> Column:
    """A text's runs and the text without them, as a struct ``runs``, ``collapsed``.

    ``runs`` lists start (word number from 0), length and period in words, by start, then period.
    ``collapsed`` joins by single spaces the words that are left when each run keeps its first
    period only.  NULL and empty texts have no runs and collapse to the empty text.
    """
    return text_udf(_report, REPORT)(text)


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with ``runs`` and ``collapsed``.

    One row per input row, repeated rows included.  Other input columns are not read and cannot clash.
    """
    return docs.select(F.col(id_col), repetition(text_col).alias("_r")).select(id_col, "_r.runs", "_r.collapsed")


def strongest_run(runs: Column) -> Column:
    """The run of most periods, exactly compared; of equal ones the first, then that of smallest period.

    NULL where there is no run.
    """
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), stronger)
