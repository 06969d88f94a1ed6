"""Packs tokenised documents into as few training sequences of one length as possible.

What matters for packing is how many pieces have each length, and there are at
most as many lengths as a sequence has tokens.  So Spark encodes the texts and
counts lengths, the small table of counts is packed, and pieces look up their
places by length and number.

Counts are packed in two steps.  First come sets that can't be bettered
(Martello and Toth's dominance): if whatever else may stand beside a piece could
be exchanged for one or two certain pieces, some best packing has that set, and
it is fixed.  The rest is packed by best fit, longest pieces first.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from scorekit.llm.common import encoded, joined_ids, slices, stored

TEXT_BYTES = 4_000_000
CACHED_CHUNKS = 1_000_000
#: Short texts encode faster than one long one.
WORDS_AT_ONCE = 100

#: (how many sequences, [(length, how many pieces of it in each)])
Pattern = tuple[int, list[tuple[int, int]]]


# ---------------------------------------------------------------- tokens

class ChunkEncoder:
    """Encodes texts word by word, remembering the ids of words seen.

    For byte-level tokenizers that let one blank start the word after it.  Words
    with their blank, and single line ends, then have ids of their own wherever
    they stand.  That isn't so for three blanks in a row, or two at the end; such
    texts are encoded whole, as are those that name a special token.
    """

    joined_blanks = re.compile(r"\s\s(?:\s|\Z)")
    plain_word = re.compile(r" ?\S+")
    #: Marks after a letter or digit have ids of their own too, so words needn't be learnt with each mark.
    marks_after_word = r"([\pL\pN])([!-/:-@\[-`{-~]+(?:\x00|$))"

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.line_end, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.special = ["\0", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [ids.tobytes() for ids in encoded(self.tokenizer, texts)]

    def _learn(self, chunks: list[str]) -> None:
        """Encodes words as the lines of a few texts, which is faster than one by one, and anything else by itself."""
        words = list(filter(self.plain_word.fullmatch, chunks))
        parts = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for part, ids in zip(parts, self._encode(["\n".join([*part, ""]) for part in parts]), strict=True):
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_end)).tolist()
            self.known.update(zip(part, (ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)), strict=True))
        others = list(set(chunks).difference(words))
        self.known.update(zip(others, self._encode(others), strict=True))

    def _is_split(self, text: str) -> bool:
        return not (self.joined_blanks.search(text) or any(token in text for token in self.special))

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null texts have none."""
        for low, high in slices(texts, TEXT_BYTES):
            held = [text or "" for text in texts[low:high].to_pylist()]
            is_split = list(map(self._is_split, held))
            parted = pa.array([text.replace(" ", "\0 ").replace("\n", "\0\n\0") if split else None
                               for text, split in zip(held, is_split)], pa.string())
            chunks = pc.split_pattern(pc.replace_substring_regex(parted, self.marks_after_word, "\\1\0\\2"), "\0")
            if len(self.known) > CACHED_CHUNKS:
                self.known.clear()
            for text, split, ids in zip(held, is_split, joined_ids(chunks, self.known, self._learn)):
                yield bytes(ids) if split else self._encode([text])[0]


@functools.cache
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker."""
    return ChunkEncoder(tokenizer_file)


# ---------------------------------------------------------------- packing of counts

def _shortest(counts: Counter[int], how_many: int, above: int = 0) -> list[int]:
    """The shortest pieces longer than ``above``, by length."""
    found: list[int] = []
    for length in sorted(counts):
        if length > above:
            found += [length] * min(counts[length], how_many - len(found))
        if len(found) == how_many:
            break
    return found


def _longest(counts: Counter[int], room: int) -> int:
    return max((length for length, count in counts.items() if count and length <= room), default=0)


def dominating_set(counts: Counter[int], length: int, capacity: int) -> list[int] | None:
    """A set with a piece of ``length`` that is at least as good as any other one, or None where none is known."""
    others, room = counts - Counter([length]), capacity - length
    partner = _longest(others, room)
    if not partner:
        return [length]
    shortest = _shortest(others, 3)
    if partner == room or sum(shortest[:2]) > room or len(shortest) < 2:
        return [length, partner]
    if len(shortest) == 3 and sum(shortest) <= room:
        return None
    # Two more pieces fit at most.
    lengths = [n for n in others if others[n] and n <= room]
    best_pair = max((n + _longest(others - Counter([n]), room - n) for n in lengths
                     if _longest(others - Counter([n]), room - n)), default=0)
    if partner >= best_pair:
        return [length, partner]
    third = _longest(others - Counter([partner]), room - partner)
    longer = _shortest(others, 2, above=third)
    if third and (len(longer) < 2 or sum(longer) > room):
        return [length, partner, third]
    return None


def fix_dominating(counts: Counter[int], capacity: int) -> tuple[list[Pattern], Counter[int]]:
    """(patterns, rest): sets that some best packing has, and how many pieces of each length are left."""
    rest, patterns, found = Counter(counts), [], True
    while found:
        found = False
        for length in sorted(rest, reverse=True):
            while rest[length] and (chosen := dominating_set(rest, length, capacity)):
                times = Counter(chosen)
                # It stays the best set while its pieces last, since others only become fewer.
                sequences = min(rest[n] // times[n] for n in times)
                patterns.append((sequences, sorted(times.items(), reverse=True)))
                rest -= Counter({n: sequences * times[n] for n in times})
                found = True
    return patterns, rest


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Best fit for pieces from the longest to the shortest, for all sequences alike at once."""
    open_: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, patterns in open_.items() if r >= length and patterns), default=capacity)
            sequences, pieces = open_[room].pop() if open_.get(room) else (left, [])
            each = min(room // length, left)
            filled = min(sequences, left // each)
            if pieces and filled < sequences:
                open_[room].append((sequences - filled, pieces))
            open_.setdefault(room - each * length, []).append((filled, [*pieces, (length, each)]))
            left -= filled * each
    return [pattern for patterns in open_.values() for pattern in patterns]


def pack_counts(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Patterns of sequences that hold all pieces."""
    patterns, rest = fix_dominating(counts, capacity)
    return patterns + best_fit(rest, capacity)


# ---------------------------------------------------------------- packing of documents

def cut(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """One row per piece with its length, and its number among the pieces of that length in one part of the input."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, end = chunk_encoder(tokenizer_file), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        counted = [0] * (capacity + 1)
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for row, ids in enumerate(encode(batch.column(1))):
                ids += end
                n_tokens = len(ids) // 4
                stops = [*range(n_tokens % capacity or capacity, n_tokens, capacity), n_tokens]
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    held, length = ids[4 * start:4 * stop], stop - start
                    values = row, piece, start, length, zlib.crc32(held), part, counted[length], held if keep_ids else None
                    counted[length] += 1
                    for column, value in zip(columns, values):
                        column.append(value)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 *(pa.array(column, kind) for column, kind in zip(columns[1:], kinds, strict=True))], schema.names)

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")),
                           T.StructField("part", T.IntegerType()), T.StructField("number", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, schema)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): where each document stands in the sequences.

    Every text is encoded and ends with ``end_id``.  Documents of more than
    ``capacity`` tokens are cut into pieces of that length, of which the first may
    be shorter.  A sequence's pieces follow each other from offset 0 without gaps.
    With ``keep_ids`` a column ``ids`` has each piece's tokens as little-endian
    unsigned 32-bit integers.

    Null and empty texts hold the end id alone.  Each row is packed, repeated and
    null ids included; an empty table gives no rows.
    """
    pieces = stored(cut(docs, tokenizer_file, end_id, capacity, id_col, text_col, keep_ids), "pieces")
    in_part = stored(pieces.groupBy("length", "part").count(), "piece-counts")
    counts = Counter({row["length"]: row["pieces"] for row in in_part.groupBy("length").agg(F.sum("count").alias("pieces")).collect()})
    places, taken, sequences = [], Counter(), 0
    for copies, held in pack_counts(counts, capacity):
        offset = 0
        for length, each in held:
            places.append((length, taken[length], taken[length] + copies * each, each, sequences, offset))
            taken[length] += copies * each
            offset += length * each
        sequences += copies
    plan = docs.sparkSession.createDataFrame(places, "length long, low long, high long, each long, first long, base long")
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = in_part.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("number"))
    placed = numbered.join(plan, "length").where("number >= low AND number < high").withColumn("nth", F.col("number") - F.col("low"))
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", F.expr("first + nth div each").alias("sequence_id"),
        F.expr("base + nth % each * length").alias("offset"), *(["ids"] if keep_ids else []))
