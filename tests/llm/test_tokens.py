"""Token files and sampled pieces: exact round trips."""

from __future__ import annotations

import os
import weakref

import numpy as np
import pyarrow as pa
from llm.texts import ODD, documents, prose
from tokenizers import Tokenizer

from scorekit.llm import token_files
from scorekit.llm.piece_sampling import PieceSampler, sample_pieces

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_files_round_trip(spark, scratch_dir, monkeypatch):
    texts = [prose(300, i % 20) for i in range(120)] + [None, "", "İstanbul's É é, <|endoftext|> ﬁ!? 12.", "mit " * 5000]
    token_files.write_tokens(documents(spark, texts).repartition(3), f"{scratch_dir}/t", WORDS, end_id=2)
    starts = {(r.part, r.block): r.block_start for r in token_files.block_starts(spark, f"{scratch_dir}/t").collect()}
    rows = sorted(token_files.read_tokens(spark, f"{scratch_dir}/t").collect(), key=lambda r: r.id)
    plain, at = Tokenizer.from_file(WORDS), 0
    for row, text in zip(rows, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert starts[row.part, row.block] + row.offset == at
        at += len(ids)


def test_words_are_learnt_once_whatever_mark_follows():
    encoder, learnt = token_files.WordEncoder(WORDS), []
    learn = encoder._learn
    encoder._learn = lambda words: learnt.extend(words) or learn(words)
    texts = ["the word, word. Word!", "a word? word; word", "I\u0307! \u0130! e\u0301, \u00e9,"]
    found = [ids.tolist() for ids in encoder(pa.array(texts))]
    assert found == [encoder.tokenizer.encode(text).ids for text in texts]
    assert [word for word in learnt if b"word" in word] == [b"word"]


def test_grammar_shortens_repetition_and_keeps_documents_apart():
    tokens = np.array([1, 2, 3] * 400 + [1, 2] * 300, np.uint32)
    rules, symbols, ends = token_files.compress(tokens, np.array([600, 1201, len(tokens)]), 10)
    assert len(symbols) < len(tokens) / 4
    lengths = token_files._rule_lengths(rules, 10)
    flat, starts = token_files.expansions(rules, lengths, 10)
    parts = [token_files.expand(symbols[a:b], flat, starts, lengths, 10) for a, b in zip([0, *ends], ends)]
    assert [len(p) for p in parts] == [600, 601, len(tokens) - 1201]
    assert np.concatenate(parts).tolist() == tokens.tolist()


def test_grammar_has_every_pair_that_pays():
    tokens = np.arange(10, 2010, dtype=np.uint32)
    tokens[::200], tokens[1::200] = 1, 2
    rules, symbols, _ = token_files.compress(tokens, np.array([len(tokens)]), 5000)
    assert rules.tolist() == [[1, 2]] and len(symbols) == len(tokens) - 10


def test_a_read_block_is_let_go_with_its_documents():
    tokens = np.arange(10, dtype=np.uint32)
    block, expected = weakref.ref(tokens), [tokens[:4].tobytes(), tokens[4:5].tobytes(), tokens[5:].tobytes()]
    found = token_files.by_document(tokens, np.array([4, 1, 5]))
    del tokens
    assert found.to_pylist() == expected
    del found
    assert block() is None


def test_odd_rows_and_empty_table(spark, scratch_dir):
    token_files.write_tokens(documents(spark, ODD), f"{scratch_dir}/odd", WORDS, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch_dir}/odd").count() == len(ODD)
    token_files.write_tokens(documents(spark, ODD).limit(0), f"{scratch_dir}/none", WORDS, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").count() == 0
    pieces = sample_pieces(documents(spark, ODD), PIECES).collect()
    assert len(pieces) == len(ODD) and all(r.lossless for r in pieces)
    assert sample_pieces(documents(spark, ODD).limit(0), PIECES).count() == 0


def test_samples_repeat_and_follow_the_lattice(spark):
    docs = documents(spark, [prose(50, i) for i in range(20)])
    first, again = ({r.doc_id: r.pieces for r in sample_pieces(d, PIECES).collect()} for d in (docs, docs.repartition(5)))
    assert first == again
    assert first != {r.doc_id: r.pieces for r in sample_pieces(docs, PIECES, seed=1).collect()}
    sampler = PieceSampler(PIECES)
    drawn = sampler.sample([b"the"] * 20_000, np.arange(20_000))
    weights = {}

    def cuts(rest: bytes, pieces: tuple) -> None:
        if not rest:
            weights[pieces] = np.exp(sum(sampler.weight[list(pieces)]))
        for piece, text in enumerate(sampler.bytes_of):
            if text and rest.startswith(text) and sampler.weight[piece] > -40:
                cuts(rest[len(text):], (*pieces, piece))

    cuts(b" the", ())
    for pieces, weight in weights.items():
        share = np.mean([tuple(d.tolist()) == pieces for d in drawn])
        assert abs(share - weight / sum(weights.values())) < 0.02
