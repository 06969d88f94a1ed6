"""Sampled subword segmentations that decode to the same text.

All ways to cut a word into pieces of a SentencePiece vocabulary form a
lattice.  Forward sums give the weight of everything before each place;
sampling backward from the word's end by these sums draws each segmentation
with its exact probability.  Draws depend on the row's key and the place alone,
so a rerun gives the same pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.llm.common import slices

TEXT_BYTES = 4_000_000
BYTE_WEIGHT = -40.0
_WORDS = re.compile(rb" *[^ ]+| +")


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values (SplitMix64's finisher)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PieceSampler:
    """Samples segmentations over the pieces of a SentencePiece model.

    Pieces weigh by Zipf's law over their rank in the vocabulary, raised to
    ``sharpness``: the larger, the more often common long pieces win.  Bytes
    stand in for what no piece covers.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_piece = np.zeros(256, np.int32)
        children: list[dict[int, int]] = [{}]
        piece_at = [-1]
        ranked = sorted((i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))),
                        key=lambda i: (-model.get_score(i), i))
        self.weight = np.zeros(size)
        for rank, i in enumerate(ranked):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_piece[value], self.bytes_of[i], self.weight[i] = i, bytes([value]), BYTE_WEIGHT
                continue
            self.bytes_of[i] = model.id_to_piece(i).replace("▁", " ").encode()
            self.weight[i] = -sharpness * np.log(rank + 2.7)
            node = 0
            for byte in self.bytes_of[i]:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece_at.append(-1)
                node = children[node][byte]
            piece_at[node] = i
        self.next = np.zeros((len(children), 256), np.int32)
        for node, following in enumerate(children):
            self.next[node, list(following)] = list(following.values())
        self.piece_at = np.array(piece_at, np.int32)

    def _edges(self, data: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece that fits somewhere in its word.

        Single bytes count where no piece holds just that character.
        """
        at = np.arange(len(data), dtype=np.int32)
        found = []
        start, node, length = at, np.zeros(len(at), np.int32), 0
        while len(start):
            node = self.next[node, data[start + length]]
            length += 1
            alive = node > 0
            start, node = start[alive], node[alive]
            piece = self.piece_at[node]
            whole = piece >= 0
            found.append((start[whole], start[whole] + length, piece[whole]))
            more = start + length < word_end[start]
            start, node = start[more], node[more]
        leads = (data & 0xC0) != 0x80
        width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        covered = np.zeros(len(data), bool)
        for start, end, _ in found[:4]:
            covered[start[width[start] == end - start]] = True
        bare = np.flatnonzero(~covered[leads][np.cumsum(leads) - 1]).astype(np.int32)
        found.append((bare, bare + 1, self.byte_piece[data[bare]]))
        return tuple(np.concatenate(part).astype(np.int32) for part in zip(*found))

    def _lattice(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Edges by end with the running chance to be drawn, and where each end's edges begin."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        begins = ends - lengths
        start, end, piece = self._edges(data, np.repeat(ends, lengths))
        begin_of = np.repeat(begins, lengths)
        # A word's end is the next word's begin, so sums are kept for the place behind each byte.
        depth = end - begin_of[start]
        order = np.lexsort((end, depth))
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        forward = np.zeros(len(data) + 1)
        weight, chance = self.weight[piece], np.empty(len(piece))
        is_begin = start == begin_of[start]
        groups = np.flatnonzero(np.diff(end, prepend=-1) != 0)
        levels = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
        group_levels = np.searchsorted(groups, levels)
        for low, high, first, last in zip(levels, levels[1:], group_levels, group_levels[1:]):
            sums = np.where(is_begin[low:high], 0.0, forward[start[low:high]]) + weight[low:high]
            total = np.logaddexp.reduceat(sums, groups[first:last] - low)
            forward[end[groups[first:last]]] = total
            chance[low:high] = np.exp(sums - forward[end[low:high]])
        running = np.cumsum(chance)
        sizes = np.diff(groups, append=len(end))
        running -= np.repeat(running[groups] - chance[groups], sizes)
        running[groups + sizes - 1] = 2.0  # the last edge takes what rounding leaves
        first_edge = np.zeros(len(data) + 1, np.int64)
        first_edge[end[groups]] = groups
        return begins, ends, start, piece, running, first_edge

    def sample(self, texts: list[bytes], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its key."""
        known: dict[bytes, int] = {}
        which, counts = [], []
        for text in texts:
            words = _WORDS.findall(b" " + text)
            which += [known.setdefault(word, len(known)) for word in words]
            counts.append(len(words))
        word, counts = np.array(which, np.int64), np.array(counts)
        begins, ends, start, piece, running, first_edge = self._lattice(list(known))
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = _mixed(np.repeat(keys.view(np.uint64), counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        active, at, begin = np.arange(len(word)), ends[word], begins[word]
        length, drawn = np.zeros(len(word), np.int64), []
        while len(active):
            seed = _mixed(seed + np.uint64(0x9E3779B97F4A7C15))
            chance = (seed >> np.uint64(11)) / 2.0 ** 53
            edge = first_edge[at]
            late = np.flatnonzero(chance >= running[edge])
            while len(late):
                edge[late] += 1
                late = late[chance[late] >= running[edge[late]]]
            drawn.append((active, piece[edge]))
            length[active] += 1
            at = start[edge]
            more = at > begin
            active, at, begin, seed = active[more], at[more], begin[more], seed[more]
        behind = np.cumsum(length)
        out = np.empty(behind[-1], np.int32)
        for turn, (members, pieces) in enumerate(drawn):
            out[behind[members] - 1 - turn] = pieces
        return np.split(out, behind[np.cumsum(counts)[:-1] - 1])

    def decode(self, pieces: np.ndarray) -> bytes:
        """The text that the pieces were sampled from."""
        return b"".join(map(self.bytes_of.__getitem__, pieces.tolist()))[1:]


def sample_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
                  sharpness: float = 1.0) -> DataFrame:
    """(id, n_pieces, pieces, lossless) per row: a sampled segmentation of the whole text.

    ``lossless`` tells whether the pieces decode to the text, byte by byte.
    Draws depend on the id, ``seed`` and the place in the text: rows that repeat
    an id and a text get the same pieces.  Null texts count as empty and have
    the one piece for the leading blank.  An empty table gives an empty result.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model_file, sharpness)
        for batch in batches:
            for low, high in slices(batch.column(2), TEXT_BYTES):
                part = batch.slice(low, high - low)
                texts = [t.as_py() for t in part.column(2)]
                pieces = sampler.sample(texts, part.column(1).to_numpy())
                sizes = np.array([len(p) for p in pieces])
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(pieces))
                same = [sampler.decode(p) == t for p, t in zip(pieces, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), lists, pa.array(same)],
                                                 [id_col, "n_pieces", "pieces", "lossless"])

    schema = T.StructType([docs.schema[id_col], T.StructField("n_pieces", T.LongType()),
                           T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())])
    return docs.select(id_col, F.xxhash64(F.lit(seed), id_col).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).mapInArrow(sample, schema)
