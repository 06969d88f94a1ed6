"""From raw documents to sampled subword pieces, stage by stage.

``STAGES`` names the steps in order.  Each takes the documents that the step
before it kept, and all but the last return the columns of documents.  ``run``
writes every step's documents to the shared working folder before the next one
reads them, so a lost executor repeats one step's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm import line_dedup, mixing, queries, simhash, toxicity
from scorekit.llm import piece_sampling
from scorekit.llm.common import stored
from scorekit.sources.tables import read_raw


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    model = toxicity.train(docs, read_raw(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; those left without a word go."""
    kept = line_dedup.drop_shared_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(mixing.WORD))
    return kept.select(*docs.columns).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, without an id only if none has one.

    Rows count by id and text, so other texts under the id of a copy stay.
    """
    key = "_".join([*docs.columns, "key"])  # no column of the documents has this name
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key")))
    groups = simhash.near_duplicates(keyed, id_col=key, shingle_words=3, max_bits=3)
    times = f"{key}_times"
    kept = keyed.join(groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count("*").alias(times)), key)
    repeated = kept.where(F.col(times) > 1).dropDuplicates([key])
    return kept.where(F.col(times) == 1).unionByName(repeated).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares."""
    taken = mixing.mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), "text_key", "copies")
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"]) & docs["source"].eqNullSafe(taken["taken_source"])
                       & (F.xxhash64(docs["text"]) == taken["text_key"]))
    copy = "_".join([*docs.columns, "copy"])  # no column of the documents has this name
    return joined.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1).cast("long"), taken["copies"])).alias(copy)).drop(copy)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword pieces of every document in the mix."""
    return piece_sampling.sample_pieces(docs, queries.tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("subword pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
