"""Periodic runs: stretches of text that repeat one group of words over and over.

Runs are found by string synchronising sets.  At each scale of 8, 16, 32, ...
words, hashes of the text's windows choose positions, about two per window,
such that equal surroundings always choose alike.  A run then holds the same
choice again one period later, so two neighbouring choices with equal
surroundings propose a period, which is compared word by word.  Windows inside
highly periodic regions are left out of the choice, or they would all be
chosen; those regions are runs found at a smaller scale, the smallest ones by
comparing each word with those up to seven before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.llm.common import slices

#: Periods below this are found by comparing words directly; must be a power of two, 8 at least.
FIRST_SCALE = 8
#: The search finds every run that repeats at least this often.
REPEATS = 4
TEXT_BYTES = 4_000_000
OMITTED = np.uint64(2 ** 64 - 1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows made of two halves with the given hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _repeats(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the longest stretches with a period that repeat often enough."""
    edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2] + period
    is_run = ends - starts >= REPEATS * period
    return starts[is_run], ends[is_run]


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch with this period around one that has it."""
    step = period
    while start > 0:
        low = max(start - step, 0)
        differing = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differing):
            start = low + int(differing[-1]) + 1
            break
        start, step = low, 2 * step
    step = period
    while end < len(words):
        high = min(end + step, len(words))
        differing = np.flatnonzero(words[end:high] != words[end - period:high - period])
        if len(differing):
            end += int(differing[0])
            break
        end, step = high, 2 * step
    return start, end


def _synchronised(hashes: np.ndarray, scale: int, regions: np.ndarray) -> np.ndarray:
    """Positions chosen by the windows of ``scale`` words that start at most ``scale`` after them.

    A position is chosen if of these windows its first or its last has the least
    hash.  Windows within ``regions``, rows of (start, end), don't count.
    """
    ranked = hashes
    inside = regions[regions[:, 1] - regions[:, 0] >= scale]
    inside = inside[inside[:, 0] < len(hashes)]
    if len(inside):
        depth = np.zeros(len(hashes) + 1, np.int32)
        np.add.at(depth, inside[:, 0], 1)
        np.add.at(depth, np.minimum(inside[:, 1] - scale + 1, len(hashes)), -1)
        ranked = np.where(np.cumsum(depth[:-1]) > 0, OMITTED, hashes)
    least, width = ranked, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    chosen = (least == ranked[:len(least)]) | (least == ranked[scale:scale + len(least)])
    return np.flatnonzero(chosen & (least != OMITTED))


def _proposals(positions: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Rows of (start, end, period): stretches that equal surroundings show to be periodic."""
    order = np.argsort(contexts, kind="stable")
    positions, contexts = positions[order], contexts[order]
    period = np.diff(positions)
    proposes = (contexts[1:] == contexts[:-1]) & (period >= scale) & (period < 2 * scale)
    first, period = positions[:-1][proposes], period[proposes]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    # Stretches that overlap by a period are one.
    begins = np.flatnonzero((np.diff(period, prepend=-1) != 0) | (np.diff(first, prepend=0) > 2 * scale))
    ends = np.append(begins[1:], len(first))[:len(begins)] - 1
    found = np.stack([first[begins], first[ends] + period[begins] + 2 * scale, period[begins]], axis=1)
    return found[found[:, 1] - found[:, 0] >= REPEATS * found[:, 2] - 2 * scale]


def repeated_stretches(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of (start, end, period) for every run of at least four periods.

    ``words`` holds the word numbers of several texts, the longest text first,
    each followed by a number that stands nowhere else; ``lengths`` counts their
    words.  A run's period is its smallest one, and no neighbouring word extends it.
    """
    found = []
    for period in range(1, min(FIRST_SCALE, len(words))):
        starts, ends = _repeats(words, period)
        found.append(np.stack([starts, ends, np.full(len(starts), period)], axis=1))
    hashes, width, scale = _joined(words.astype(np.uint64), np.uint64(1)), 1, FIRST_SCALE
    while live := int((lengths[lengths >= REPEATS * scale] + 1).sum()):
        words, hashes = words[:live], hashes[:live - width + 1]
        while width < scale:
            hashes = _joined(hashes[:-width], hashes[width:])
            width *= 2
        known = np.concatenate(found)
        positions = _synchronised(hashes, scale, known[REPEATS * known[:, 2] <= scale])
        contexts = _joined(hashes[positions], hashes[positions + scale])
        for start, end, period in _proposals(positions, contexts, scale).tolist():
            if np.array_equal(words[start:end - period], words[start + period:end]):
                start, end = _extended(words, start, end, period)
                if end - start >= REPEATS * period:
                    found.append(np.array([[start, end, period]]))
        scale *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A stretch found with several periods has the smallest one.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _runs_of_texts(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[np.ndarray]:
    """Per text, rows of (start, length, period) by start, then period."""
    lengths = np.array([len(words) for words in texts])
    order = np.argsort(-lengths, kind="stable")
    flat = pa.array([word for i in order for word in texts[i]], pa.binary()).dictionary_encode().indices.to_numpy()
    lengths = lengths[order]
    ends = np.cumsum(lengths)
    words = np.insert(flat.astype(np.int64), ends, -1 - np.arange(len(texts)))
    runs = repeated_stretches(words, lengths)
    size = runs[:, 1] - runs[:, 0]
    runs, size = [part[size >= np.maximum(min_words, min_repeats * runs[:, 2])] for part in (runs, size)]
    begins = ends - lengths + np.arange(len(texts))
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    placed = np.stack([runs[:, 0] - begins[text], size, runs[:, 2]], axis=1)
    placed = placed[np.lexsort((placed[:, 2], placed[:, 0], text))]
    out: list = [None] * len(texts)
    for i, part in zip(order, np.split(placed, np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])):
        out[i] = part
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut down to its first period."""
    if len(runs):
        stays = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            stays[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(stays)]
    return b" ".join(words)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
              min_repeats: int = REPEATS) -> DataFrame:
    """(id, n_words, runs, collapsed) for every document.

    Words are what blanks separate.  ``runs`` lists (start, length, period) in
    words, by start and then period, of every stretch that has ``min_words`` words
    and repeats its smallest period ``min_repeats`` times at least (four or more).
    ``collapsed`` is the text with one period left of each run and one blank
    between words.

    Null and empty texts have no runs and collapse to an empty text.  Each row
    gives one row, repeated and null ids included; other columns are ignored.
    A text is held whole by one task, in some hundred bytes for each word.
    """
    if min_repeats < REPEATS:
        raise ValueError(f"runs of fewer than {REPEATS} periods aren't searched for")
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1), TEXT_BYTES):
                texts = [(text.as_py() or b"").split() for text in batch.column(1)[low:high]]
                runs = _runs_of_texts(texts, min_words, min_repeats)
                flat = np.concatenate(runs)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(flat[:, i], pa.int64()) for i in range(3)], fields=list(run_type)))
                collapsed = pa.array([_collapsed(*text).decode() for text in zip(texts, runs)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array([len(words) for words in texts], pa.int64()), listed, collapsed],
                    [id_col, "n_words", "runs", "collapsed"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType())
                                                                           for name in ("start", "length", "period")]))),
                           T.StructField("collapsed", T.StringType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text")).mapInArrow(search, schema)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document how many runs it has, the one that repeats most, and checksums of all runs and the collapsed text.

    Of runs that repeat equally often, the first one counts, then the one with
    the smaller period.  A document without runs has nulls there.
    """
    strongest = F.expr("""aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), try_element_at(runs, 1),
        (best, r) -> if(r.length * best.period > best.length * r.period, r, best))""")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    found = find_runs(docs, id_col, text_col).withColumn("best", strongest)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
