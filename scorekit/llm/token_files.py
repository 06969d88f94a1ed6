"""Token files: documents as ids, compressed by pair grammars, readable one by one.

Documents are encoded in ascending id order and written in blocks.  In each
block the pairs of neighbouring ids that occur most are replaced by new ids,
again and again (Re-Pair); the block keeps the rules and how many ids each rule
stands for, so one document can be found and expanded without the others.
Files are Parquet, one row per block, so any store that Spark writes to holds
them, and a lost task's files are never seen.
"""

from __future__ import annotations

import functools
import itertools
import operator
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from scorekit.llm.common import encoded, joined_ids, slices

BLOCK_TOKENS = 2_000_000
TEXT_BYTES = 4_000_000
#: A rule takes as much room as three ids, so it pays from four uses on.
MIN_PAIRS = 4
CACHED_WORDS = 1_000_000
#: Short texts encode faster than one long one.
WORDS_AT_ONCE = 100


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen.

    Needs a tokenizer that drops blanks, never joins what they separate, ignores
    case and marks the last piece of a word with ``</w>``; then a text's ids are
    those of its words, one after the other.
    """

    #: Marks after a letter or digit have ids of their own, so words needn't be learnt with each mark.  Clean-up can
    #: turn other letters than small ones into a letter and an accent, which marks would join.
    marks_after_word = r"([\p{Ll}\pN])([!-/:-@\[-`{-~]+(?:\s|$))"

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # For words of lower-case letters only, which the file's own clean-up and splitting leave alone.
        self.letters = Tokenizer.from_file(tokenizer_file)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.special = ["<|", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values() if "<|" not in t.content)]
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = b" ".join(words).decode("utf-8", "replace").split(" ") if words else []
        is_letters = [text.isalpha() and (text.islower() if text.isascii() else
                                          text == text.lower() and unicodedata.is_normalized("NFC", text)) for text in texts]
        letters = list(itertools.compress(texts, is_letters))
        if letters:
            parts = [" ".join(letters[i:i + WORDS_AT_ONCE]) for i in range(0, len(letters), WORDS_AT_ONCE)]
            ids = np.concatenate(list(encoded(self.letters, parts)))
            last = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            held = map(ids.tobytes().__getitem__, map(slice, [0, *last], last))
            self.known.update(zip(itertools.compress(words, is_letters), held, strict=True))
        other = list(itertools.compress(range(len(texts)), map(operator.not_, is_letters)))
        for i, ids in zip(other, encoded(self.tokenizer, [texts[i] for i in other]), strict=True):
            self.known[words[i]] = ids.tobytes()

    def _words(self, texts: pa.Array) -> pa.Array:
        """The words of each text, in lower case and without marks after them unless it may name a special token."""
        texts = texts.cast(pa.binary()).view(pa.string())
        is_special = functools.reduce(pc.or_, (pc.match_substring(texts, token) for token in self.special))
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), self.marks_after_word, r"\1 \2")
        return pc.ascii_split_whitespace(pc.if_else(is_special, texts, parted)).cast(pa.list_(pa.binary()))

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; null texts have none."""
        for low, high in slices(texts, TEXT_BYTES):
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for ids in joined_ids(self._words(texts[low:high]), self.known, self._learn):
                yield np.frombuffer(ids, np.uint32)


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker; Spark already keeps the cores busy, so it starts no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def _places_by_pair(pairs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays, ordered by pair and then by place."""
    bits = int(at[-1]).bit_length()
    if int(pairs.max()).bit_length() + bits > 63:
        order = np.argsort(pairs, kind="stable")
        return pairs[order], at[order]
    pairs <<= bits
    pairs |= at
    pairs.sort()
    return pairs >> bits, pairs & ((1 << bits) - 1)


def compress(tokens: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols, ends).

    Rule ``i`` is a pair of symbols and has symbol ``first_rule + i``.  All pairs
    that are frequent in one pass are replaced together.  The next pass counts
    only where a frequent pair can stand: at those left over and beside the new
    symbols.  When few are left, all are counted again with a lower bound on how
    frequent they must be; with the lowest bound, until a pass finds none that
    pays for its rule.  No pair crosses the end of a document.
    """
    rules = [np.empty((0, 2), np.uint32)]
    n_rules, tokens, ends = 0, tokens.astype(np.int64), ends.copy()
    least = max(MIN_PAIRS, len(tokens) // 100_000)
    is_open = np.ones(len(tokens), bool)
    while len(tokens) > 1:
        is_open[ends[ends > 0] - 1] = False
        is_open[-1] = False
        at = np.flatnonzero(is_open)
        is_open[:] = False
        n_symbols, n_new = first_rule + n_rules, 0
        if len(at):
            pairs, places = _places_by_pair(tokens[at] * n_symbols + tokens[at + 1], at)
            starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            counts = np.diff(starts, append=len(pairs))
            is_frequent = counts >= least
            pairs, counts = pairs[starts[is_frequent]], counts[is_frequent]
            which = np.zeros(len(tokens), np.int32)
            which[places[np.repeat(is_frequent, np.diff(starts, append=len(places)))]] = np.repeat(np.arange(1, len(pairs) + 1, dtype=np.int32), counts)
            at = np.flatnonzero(which)
            is_open[at] = True
            # Of pairs that overlap, every second one from the left is replaced.
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            is_free = (np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) & 1 == 0
            at = at[is_free]
            which = which[at] - 1
            pays = np.bincount(which, minlength=len(pairs)) >= MIN_PAIRS
            is_paid = pays[which]
            at, which = at[is_paid], which[is_paid]
            n_new = len(at)
        if n_new:
            rules.append(np.stack(np.divmod(pairs[pays], n_symbols), axis=1).astype(np.uint32))
            tokens[at] = (n_symbols + np.cumsum(pays) - 1)[which]
            n_rules += len(rules[-1])
            is_open[at] = True
            is_open[np.maximum(at - 1, 0)] = True
            is_kept = np.ones(len(tokens), bool)
            is_kept[at + 1] = False
            tokens, is_open = tokens[is_kept], is_open[is_kept]
            ends -= np.searchsorted(at + 1, ends)
        elif least == MIN_PAIRS:
            break
        if least > MIN_PAIRS and n_new <= len(tokens) // 20:
            least = least // 3 if least >= 6 * MIN_PAIRS else MIN_PAIRS
            is_open[:] = True
    return np.concatenate(rules), tokens.astype(np.uint32), ends


def expansions(rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """(flat, starts): the ids that each rule stands for, one after the other."""
    flat = rules.reshape(-1)
    while (is_rule := flat >= first_rule).any():
        size = is_rule + 1
        first = (np.cumsum(size) - size)[is_rule]
        pairs = rules[flat[is_rule] - np.uint32(first_rule)]
        flat = np.repeat(flat, size)
        flat[first], flat[first + 1] = pairs[:, 0], pairs[:, 1]
    return flat, np.cumsum(lengths, dtype=np.int64) - lengths


def expand(symbols: np.ndarray, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    is_rule = symbols >= first_rule
    rule = symbols[is_rule].astype(np.int64) - first_rule
    size = np.ones(len(symbols), np.int64)
    size[is_rule] = lengths[rule]
    out = np.repeat(symbols, size)
    begins = np.cumsum(size) - size
    inside = np.repeat(is_rule, size)
    out[inside] = flat[np.repeat(starts[rule] - begins[is_rule], lengths[rule]) + np.flatnonzero(inside)]
    return out


def by_document(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The ids of a block as one binary value per document.

    They stay where they are: Arrow never lets go of memory that it has copied
    from memory views, so a worker would keep every block it ever read.
    """
    places = pa.array(np.concatenate([[0], 4 * np.cumsum(sizes)])).cast(pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, places.buffers()[1], pa.py_buffer(tokens)])


def _rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((1 if left < first_rule else lengths[left - first_rule])
                       + (1 if right < first_rule else lengths[right - first_rule]))
    return np.array(lengths, np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write token files in ascending id order.

    Null ids come first; rows that repeat an id follow each other, ordered by
    text.  Null and empty texts hold the end id alone.  An empty table writes
    no blocks.
    """
    id_type = docs.schema[id_col].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, block = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        first_rule = len(encode.ends)
        ids: list = []
        tokens: list[np.ndarray] = []
        end = np.array([end_id], np.uint32)

        def row() -> pa.RecordBatch:
            sizes = np.array([len(t) + 1 for t in tokens])
            flat = np.concatenate([x for t in tokens for x in (t, end)])
            rules, symbols, ends = compress(flat, np.cumsum(sizes), first_rule)
            values = [part, block, first_rule, len(flat), pa.array(ids).to_pylist(), sizes.tolist(), ends.tolist(),
                      rules.tobytes(), _rule_lengths(rules, first_rule).tobytes(), symbols.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names)

        kinds: list = []
        names = [f.name for f in schema]
        size = 0
        for batch in batches:
            kinds = kinds or [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(batch.column(0).type),
                              pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            for name, found in zip(batch.column(0), encode(batch.column(1))):
                ids.append(name.as_py())
                tokens.append(found)
                size += len(found) + 1
                if size >= BLOCK_TOKENS:
                    yield row()
                    ids, tokens, size, block = [], [], 0, block + 1
        if tokens:
            yield row()

    long_list = T.ArrayType(T.LongType())
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("first_rule", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", long_list),
        T.StructField("ends", long_list), T.StructField("rules", T.BinaryType()), T.StructField("rule_lengths", T.BinaryType()),
        T.StructField("symbols", T.BinaryType())])
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).repartitionByRange("id")
    ordered.sortWithinPartitions("id", "text").mapInArrow(blocks, schema).write.parquet(path)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, block, block_start): how many ids stand before each block."""
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(path).select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("block_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(part, block, id, offset, tokens) per document, decoded from token files.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers and
    ``offset`` is their place in the block.
    """
    table = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                first_rule = row["first_rule"].as_py()
                rules, lengths, symbols = (np.frombuffer(row[c].as_buffer(), np.uint32) for c in ("rules", "rule_lengths", "symbols"))
                flat, starts = expansions(rules.reshape(-1, 2), lengths, first_rule)
                sizes = row["sizes"].values.to_numpy()
                tokens = by_document(expand(symbols, flat, starts, lengths, first_rule), sizes)
                fixed = [pa.array(np.full(len(sizes), row[c].as_py(), np.int32)) for c in ("part", "block")]
                yield pa.RecordBatch.from_arrays(
                    [*fixed, row["ids"].values, pa.array(np.cumsum(sizes) - sizes), tokens],
                    ["part", "block", "id", "offset", "tokens"])

    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
                           T.StructField("id", table.schema["ids"].dataType.elementType),
                           T.StructField("offset", T.LongType()), T.StructField("tokens", T.BinaryType())])
    return table.mapInArrow(decode, schema)
