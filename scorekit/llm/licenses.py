"""Short licence notices in documents, misspelt ones included.

A notice with at most ``k`` wrong letters, cut into ``k + 1`` pieces, holds at
least one piece unchanged.  The pieces are looked up exactly; around each place
found, bounded-error matching decides whether the notice stands there, where it
starts and ends, and how many edits it takes.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Label, phrase in plain lower-case words, and wrong letters allowed.
NOTICES = (
    ("agpl", "gnu affero general public license", 2),
    ("apache-2", "apache license version 2", 2),
    ("bsd", "redistribution and use in source and binary forms", 4),
    ("cc-by", "licensed under cc by", 2),
    ("cc-by-nc", "cc by nc", 0),
    ("cc-by-nc", "creative commons attribution noncommercial", 4),
    ("cc-by-sa", "cc by sa", 0),
    ("cc-by-sa", "creative commons attribution sharealike", 4),
    ("cc0", "cc0", 0),
    ("cc0", "creative commons zero", 2),
    ("gpl", "gnu general public license", 2),
    ("isc", "distribute this software for any purpose with or without fee", 3),
    ("isc", "permission to use copy modify and or distribute this software", 2),
    ("isc", "under the isc license", 1),
    ("lgpl", "gnu lesser general public license", 2),
    ("lgpl", "gnu library general public license", 2),
    ("mit", "permission is hereby granted free of charge", 4),
    ("mit", "under the mit license", 2),
    ("mpl", "mozilla public license", 2),
)

#: Words after a phrase that make it another licence.
OTHERWISE = {"licensed under cc by": (b"nc", b"nd", b"sa")}

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Hit(NamedTuple):
    """A notice found: label, phrase, first word, characters from and to in the joined words, wrong letters."""

    label: str
    phrase: str
    word: int
    start: int
    end: int
    edits: int


class NoticeSearch:
    """Finds the notices in a text."""

    def __init__(self, notices=NOTICES) -> None:
        self.seeds = []
        for label, phrase, edits in notices:
            whole = f" {phrase} ".encode()
            cuts = [round(i * len(whole) / (edits + 1)) for i in range(edits + 2)]
            pattern = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(phrase.encode()), edits))
            for start, end in zip(cuts, cuts[1:]):
                self.seeds.append((whole[start:end], start, len(whole), edits, pattern, label, phrase))

    def __call__(self, text: bytes | None) -> tuple[int, list[Hit]]:
        """Number of words, and the hits in order; of overlapping hits of a label the closest stays."""
        words = (text or b"").translate(_LETTERS).split()
        joined = b" " + b" ".join(words) + b" "
        found = set()
        for seed, offset, length, edits, pattern, label, phrase in self.seeds:
            at = joined.find(seed)
            while at >= 0:
                low, high = max(0, at - offset - edits), at - offset + length + edits
                match = pattern.search(joined, low, min(len(joined), high))
                if match and _digits(match[0]) == _digits(phrase.encode()):
                    if joined[match.end() + 1:match.end() + 3] not in OTHERWISE.get(phrase, ()):
                        found.add((sum(match.fuzzy_counts), *match.span(), label, phrase))
                at = joined.find(seed, at + 1)
        if not found:
            return len(words), []
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        taken: dict[str, list[tuple[int, int]]] = {}
        hits: list[Hit] = []
        for edits, start, end, label, phrase in sorted(found):
            spans = taken.setdefault(label, [])
            place = bisect.bisect(spans, (start, end))
            if (place == 0 or spans[place - 1][1] <= start) and (place == len(spans) or spans[place][0] >= end):
                spans.insert(place, (start, end))
                hits.append(Hit(label, phrase, int(np.searchsorted(blanks, start)) - 1, start, end, edits))
        return len(words), sorted(hits, key=lambda h: (h.start, h.end, h.label))


def _digits(text: bytes) -> bytes:
    return bytes(c for c in text if 48 <= c <= 57)


HITS = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("phrase", T.StringType()), T.StructField("word", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("edits", T.LongType())]))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES) -> DataFrame:
    """(id, n_words, hits) per row; ``hits`` tells label, phrase, place and wrong letters of each notice.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z lower-cased.  Numbers in a notice must match exactly.
    Whole texts are searched; null and empty ones have no words and no hits.
    Repeated rows and null ids each get a row, and an empty table gives none.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = NoticeSearch(notices)
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()),
                                   ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))
        for batch in batches:
            results = [find(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in results], pa.int64()),
                 pa.array([[h._asdict() for h in hits] for _, hits in results], kind)], [id_col, "n_words", "hits"])

    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("hits", HITS)])
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(search, schema)
