"""Packing of documents into sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scorekit.llm.packing import ChunkEncoder, best_fit, fix_dominating, pack, pack_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every place of every piece."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def held(patterns) -> Counter:
    total: Counter = Counter()
    for copies, pieces in patterns:
        for length, each in pieces:
            total[length] += copies * each
    return total


def test_fixed_sets_keep_the_least_number_of_sequences():
    draw = random.Random(3)
    fixed_pieces = 0
    for _ in range(400):
        capacity = draw.choice([10, 12, 20, 30])
        lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 9))), reverse=True)
        patterns, rest = fix_dominating(Counter(lengths), capacity)
        assert held(patterns) + rest == Counter(lengths)
        assert all(sum(n * each for n, each in pieces) <= capacity for _, pieces in patterns)
        fixed = sum(copies for copies, _ in patterns)
        assert fixed + fewest(tuple(sorted(rest.elements(), reverse=True)), capacity) == fewest(tuple(lengths), capacity), lengths
        fixed_pieces += len(lengths) - rest.total()
    assert fixed_pieces > 1000


def test_best_fit_equals_packing_one_piece_at_a_time():
    draw = random.Random(4)
    for _ in range(100):
        counts = Counter({draw.randint(1, 60): draw.randint(1, 30) for _ in range(draw.randint(1, 15))})
        rooms: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = min((room for room in rooms if room >= length), default=None)
            if fitting is None:
                rooms.append(60 - length)
            else:
                rooms[rooms.index(fitting)] -= length
        patterns = best_fit(counts, 60)
        assert held(patterns) == counts
        assert Counter(dict.fromkeys(range(61), 0)) + Counter(rooms) == sum(
            (Counter({60 - sum(n * e for n, e in pieces): copies}) for copies, pieces in patterns), Counter())


def test_large_counts_come_near_the_total():
    draw = random.Random(5)
    counts = Counter({length: draw.randint(1, 10 ** 9) // length for length in range(1, 1025)})
    patterns = pack_counts(counts, 1024)
    assert held(patterns) == +counts
    total = sum(length * count for length, count in counts.items())
    assert sum(copies for copies, _ in patterns) <= 1.001 * total / 1024


def test_encoding_equals_the_tokenizer():
    draw = random.Random(6)
    parts = [" ", "  ", "\n", "\t", " ", "\r\n", "word", "it's", "'s", "Élan", "42", "!?", "<|endoftext|>", "日本", "\0", "\x1c", "́"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(20_000)]
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, ChunkEncoder(TOKENIZER)(pa.array(texts)), whole, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text)


def test_words_are_learnt_once_whatever_mark_follows():
    encoder, learnt = ChunkEncoder(TOKENIZER), []
    learn = encoder._learn
    encoder._learn = lambda chunks: learnt.extend(chunks) or learn(chunks)
    texts = ["the word, word. word!", "a word? word; word"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(pa.array(texts))]
    assert found == [encoder.tokenizer.encode(text).ids for text in texts]
    assert [chunk for chunk in learnt if "word" in chunk] == [" word"]


def test_every_token_has_one_place(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choice(["one", "two", "three"]) for _ in range(draw.choice([0, 3, 30, 99, 100, 101, 700]))) for _ in range(300)]
    rows = [(i, text, 1, 2) for i, text in enumerate(texts)] + [(None, None, 1, 2), (5, texts[5], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, part int").repartition(5)
    placed = pack(docs, TOKENIZER, end_id=2, capacity=100, keep_ids=True).collect()
    encoder = Tokenizer.from_file(TOKENIZER)
    expected = Counter((i, tuple(encoder.encode(text or "", add_special_tokens=False).ids) + (2,)) for i, text, *_ in rows)
    documents: dict = {}
    sequences: dict = {}
    for row in placed:
        assert row["length"] * 4 == len(row["ids"]) and row["ids_crc32"] == zlib.crc32(row["ids"])
        documents.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for name, pieces in documents.items():
        if name != 5:
            pieces.sort(key=lambda row: row["piece"])
            assert [row["start"] for row in pieces] == [sum(r["length"] for r in pieces[:i]) for i in range(len(pieces))]
            ids = np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4").tolist()
            assert expected[name, tuple(ids)] == 1
            assert all(row["length"] == 100 for row in pieces[1:])
    assert len(documents) == len(rows) - 1
    for held_pieces in sequences.values():
        end = 0
        for offset, length in sorted(held_pieces):
            assert offset == end
            end += length
        assert end <= 100
    total = sum(row["length"] for row in placed)
    assert len(sequences) <= -(-total // 100) + 2


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, end_id=2).count() == 0
