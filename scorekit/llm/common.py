"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorekit.session import workspace_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = workspace_dir(spark, name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Text with A-Z lower-cased and every other character left alone."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def draw(*keys: Column) -> Column:
    """A repeatable number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2 ** 53))


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of rows that hold about ``most_bytes`` of text each."""
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= most_bytes:
            yield start, row + 1
            start, size = row + 1, 0
    if start < len(texts):
        yield start, len(texts)


def joined_ids(split: pa.Array, known: dict, learn: Callable[[list], None]) -> Iterator[memoryview]:
    """The ids of each text, given as a list of its words, one word's after the other.

    ``known`` has the ids of words as bytes; ``learn`` adds those of the words that it lacks.
    Each distinct word is looked up once.
    """
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    found = list(map(known.get, distinct))
    new = [i for i, ids in enumerate(found) if ids is None]
    learn([distinct[i] for i in new])
    for i in new:
        found[i] = known[distinct[i]]
    ids = pa.array(found, pa.large_binary()).take(words.indices)
    _, places, held = ids.buffers()
    lengths = pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False)
    stops = np.frombuffer(places, np.int64, len(ids) + 1)[np.concatenate([[0], np.cumsum(lengths)])].tolist()
    held = memoryview(held or b"")
    for start, stop in zip(stops, stops[1:]):
        yield held[start:stop]


def encoded(tokenizer: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of each text, a few texts at a time since what the tokenizer returns takes much room."""
    for i in range(0, len(texts), 50):
        for found in tokenizer.encode_batch_fast(texts[i:i + 50], add_special_tokens=False):
            yield np.array(found.ids, "<u4")
