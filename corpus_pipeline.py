"""From raw documents to token ids: language, repeated lines, near copies, benchmark, encoding.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before it
kept.  All but the last return the columns of `docs`.  `run` writes every stage's result
as Parquet under the session's checkpoint folder, so that a lost executor costs one
stage's tasks at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import contamination, language_id, repeated_lines, sentence_pieces, shingle_join
from cinelake.sources.scratch import materialize
from cinelake.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text), where doc_id also tells apart texts that share an id."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")


def _rows(docs: DataFrame) -> DataFrame:
    """(row, key) with the same key as `_keyed` gives, as one number."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))


def _keys(found: DataFrame) -> DataFrame:
    """The keys of `found`, written first: Spark then sends them to all tasks only if they are few."""
    return materialize(found.select(F.xxhash64("doc_id.doc_id", "doc_id.text_key").alias("key")).distinct(), "documents")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the table declares; others go."""
    model = language_id.train(docs)
    found = language_id.identify_languages(docs, F.col("text"), F.col("lang"), F.col("source"), model)
    return found.where("not rejected").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; one with nothing else goes."""
    left = repeated_lines.drop_repeated_lines(docs).where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(
        *(
            F.when(F.col("n_dropped") > 0, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
            for c in docs.columns
        )
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares its shingles, and those without any."""
    groups = shingle_join.shingle_groups(_keyed(docs))
    kept = _keys(groups.where(F.col("doc_id") == F.col("component_id")))
    rows = _rows(docs).join(kept, "key", "left_semi")
    # Rows that are repeated as a whole have one key.
    return rows.groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row from the benchmark."""
    found = contamination.find_contamination(_keyed(docs), read_table(spark, sf_dir, "benchmark"))
    return _rows(docs).join(_keys(found.where("n_hit > 0")), "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentence_pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
