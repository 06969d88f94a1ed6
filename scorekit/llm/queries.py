"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm import (exact_dedup, licenses, line_dedup, mixing, packing, page_wrappers, piece_sampling, simhash, toxicity,
                          vector_search)
from scorekit.llm import token_files as token_store
from scorekit.session import workspace_dir
from scorekit.sources.tables import read_raw


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies: SimHash of 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicates(read_raw(spark, sf_dir, "documents"), shingle_words=3, max_bits=3)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_dedup.exact_duplicates(spark, f"{sf_dir}/documents*.parquet", workspace_dir(spark, "copies", fresh=True))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from each document because many documents hold them."""
    kept = line_dedup.drop_shared_lines(read_raw(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    mixed = mixing.mix_sources(read_raw(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row")).drop("row")


def most_similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_products(read_raw(spark, sf_dir, "embeddings"), F.expr("vec_id % 50 = 0"), k=5)


#: Phrases whose exact places are counted.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names, exactly or misspelt, and where."""
    return license_report(licenses.find_notices(read_raw(spark, sf_dir, "documents")))


def license_report(found: DataFrame) -> DataFrame:
    """Per document: places of the base phrases, the labels found and how close the closest notice is."""
    base = F.filter("hits", lambda h: (h["edits"] == 0) & h["phrase"].isin(*BASE_PHRASES))

    def labels(hits):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")

    places = F.transform(base, lambda h: h["word"])
    score = F.coalesce(F.array_max(F.transform("hits", lambda h: 1 - h["edits"] / F.length(h["phrase"]))), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("hits")).alias("labels"), score.alias("score"), "hits")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents written as token files and read back: where each one starts, its length and checksum."""
    path = workspace_dir(spark, "token-files", fresh=True)
    token_store.write_tokens(read_raw(spark, sf_dir, "documents"), path, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2)
    read = token_store.read_tokens(spark, path).select(
        "part", "block", F.col("id").alias("doc_id"), "offset", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
    return read.join(token_store.block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def sampled_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled subword segmentation of every document."""
    return piece_sampling.sample_pieces(read_raw(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document stands in training sequences of 1,024 tokens."""
    return packing.pack(read_raw(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of the id, is kept out of training."""
    docs, held_out = read_raw(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, read_raw(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_wrappers.main_text(read_raw(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
