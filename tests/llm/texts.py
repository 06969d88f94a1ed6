"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    """Random words from a made-up vocabulary, in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(("ba", "de", "ki", "lo", "mu", "ré", "sto", "tra")) for _ in range(1 + rng.randrange(vocabulary) % 3))
        out.append(word + rng.choice((" ", " ", " ", ", ", ".\n" if i % 9 == 8 else " ")))
    return "".join(out)


def documents(spark, texts, first_id: int = 0):
    """A documents table from texts or (doc_id, text, source) tuples."""
    rows = [t if isinstance(t, tuple) else (first_id + i, t, f"src{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


#: Null, empty, blank, repeated and very long texts, null ids and sources.
ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, prose(60, 1), "b"), (4, prose(60, 1), "b"), (5, prose(60, 1).upper(), None),
       (None, prose(60, 2), "b"), (None, None, None), (6, "word " * 30_000, "c"), (7, "x" * 100_000, "c"), (8, "\x00   ▁ é", "é")]
