"""Toxic documents by compression distance.

One zstandard dictionary is made of words that toxic documents use and others
don't, a second one of ordinary words.  Each word of a text is a window: it is
compressed with both dictionaries, and the bytes that the toxic one saves say
how much closer the window is to toxic text.  The closest window decides, by a
threshold calibrated on labelled documents.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from scorekit.llm.common import draw, stored

LABELLED_PER_CLASS = 4000
#: Words that each dictionary holds at most, the most telling or most common first.
COMMON_WORDS = 2500
REMEMBERED_WORDS = 1_200_000
#: Stands around each window and in both dictionaries, so that short windows compress at all.
FRAME = b"the quick brown fox jumps over the lazy dog 0123456789 and packs my box with five dozen liquor jugs;"
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class ToxicityModel(NamedTuple):
    """Words of both dictionaries, and the saving in bytes from which a text is toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 0.0


def _words(text: bytes | None) -> set[bytes]:
    """Runs of letters, A-Z lower-cased."""
    return set((text or b"").translate(_LETTERS).split())


class Windows:
    """Bytes that the toxic dictionary saves on each window, remembered by window."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, min_match=4, write_content_size=False, write_dict_id=False, write_checksum=False)
        self.compressors = []
        for words in (ordinary, toxic):
            content = zstandard.ZstdCompressionDict(words + b" " + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))
        self.known: dict[bytes, int] = {}

    def saving(self, word: bytes) -> int:
        window = FRAME + b" " + word + b" " + FRAME[:16]
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic

    def most(self, text: bytes | None) -> int:
        """The largest saving over all windows of the text; without windows, that of an empty one."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, words = self.known, _words(text) or {b""}
        for word in words:
            if word not in known:
                known[word] = self.saving(word)
        return max(map(known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _windows(toxic: bytes, ordinary: bytes) -> Windows:
    """One memory of windows for all tasks of a Python worker."""
    return Windows(toxic, ordinary)


def _savings(docs: DataFrame, text_col: str, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` with the largest saving of each text instead of the text."""
    others = [c for c in docs.columns if c != text_col]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(model.toxic, model.ordinary)
        for batch in batches:
            most = [windows.most(text.as_py()) for text in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(most, pa.int64())], [*others, name])

    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(name, T.LongType())])
    return docs.select(*others, F.col(text_col).cast("binary").alias(text_col)).mapInArrow(measure, schema)


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): documents of each class with the word; near copies count once."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_words(text.as_py())) for text in batch.column(1)]
            alike = [" ".join(f"{min((xxh64_intdigest(w, seed) for w in ws), default=0):x}" for seed in (1, 2, 3)) for ws in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(alike), pa.array(found, pa.list_(pa.binary()))],
                                             ["toxic", "alike", "words"])

    one_each = labelled.select("toxic", F.col("text").cast("binary")).mapInArrow(
        words, "toxic int, alike string, words array<binary>").dropDuplicates(["toxic", "alike"])
    return one_each.select("toxic", F.explode(F.concat("words", F.array(F.lit(b"")))).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          labelled_per_class: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """Make both dictionaries and the threshold from labelled documents.

    At most ``labelled_per_class`` documents of each class are used, chosen by
    a hash of their id.  Words count as toxic when at least one in a hundred
    toxic documents (and four) has them, ten times more often than ordinary
    ones.  Each dictionary holds its first ``COMMON_WORDS`` words; texts are
    scored whole either way.  Rows without a label are left out; without toxic examples nothing
    scores as toxic.
    """
    chosen = [labels.where(F.col(label_col) == kind).orderBy(draw(F.col(id_col)), id_col).limit(labelled_per_class)
              .select(F.col(id_col).alias("labelled_id"), F.lit(kind).alias("toxic")) for kind in (0, 1)]
    bounded = F.broadcast(chosen[0].unionByName(chosen[1]))
    labelled = stored(docs.join(bounded, docs[id_col] == bounded["labelled_id"]).select("toxic", docs[text_col].alias("text")),
                      "toxicity-examples")
    counts = stored(_word_counts(labelled), "toxicity-words")
    totals = counts.where(F.col("word") == F.lit(b"")).first()
    n_toxic, n_ordinary = (totals["toxic"], totals["ordinary"]) if totals else (0, 0)
    if not n_toxic:
        return ToxicityModel(b"", b"", math.inf)
    words = counts.where(F.octet_length("word") > 0)
    telling = words.where((F.col("toxic") >= max(4, n_toxic // 100))
                          & (F.col("toxic") / n_toxic > 10 * (F.col("ordinary") + 1) / (n_ordinary + 1)))
    common = words.where("ordinary > 0").join(telling.select("word"), "word", "left_anti")
    toxic, ordinary = (b" ".join(bytes(r["word"]) for r in reversed(top.orderBy(F.desc(by), "word").limit(COMMON_WORDS).collect()))
                       for top, by in ((telling, "toxic"), (common, "ordinary")))
    model = ToxicityModel(toxic, ordinary)
    seen = _savings(labelled, "text", model, "saving").groupBy("saving").pivot("toxic", [0, 1]).count().na.fill(0).collect()
    return model._replace(threshold=best_threshold([(r["saving"], r["0"], r["1"]) for r in seen]))


def best_threshold(counts: list[tuple[int, int, int]]) -> float:
    """The cut between (saving, ordinary, toxic) counts with the fewest errors, both classes weighing the same."""
    ordinary, toxic = (max(1, sum(c[i] for c in counts)) for i in (1, 2))
    cuts = [s + 0.5 for s in range(min(c[0] for c in counts) - 1, max(c[0] for c in counts) + 1)]
    errors = {cut: sum(o / ordinary if s > cut else t / toxic for s, o, t in counts) for cut in cuts}
    best = [cut for cut in cuts if errors[cut] <= min(errors.values()) + 1e-9]
    return best[len(best) // 2]


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row: 0 to 1, from 0.5 on for texts whose closest window reaches the threshold.

    Whole texts are scored.  Null, empty and wordless texts have one empty
    window.  Repeated rows and null ids each get a row; an empty table gives
    none.
    """
    saved = _savings(docs.select(id_col, text_col), text_col, model, "saving")
    return saved.select(id_col, (1 / (1 + F.exp(F.lit(float(model.threshold)) - F.col("saving")))).alias("score"))


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows that score 0.5 or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(model.toxic, model.ordinary)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([windows.most(bytes(t.as_buffer()) if t.is_valid else None) < model.threshold
                                         for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
