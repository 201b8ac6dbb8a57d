"""Runs of the corpus operators over the tables of a folder, with production parameters.

Each function takes (spark, folder), reads whole tables and returns a lazy DataFrame.
Tokenizer files are looked for in the folder named by TOKENIZER_DIR.
"""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import close_vectors, contamination, language_id, latent_words, secret_scan
from cinelake.llm import sentence_pieces, shingle_join, token_alignment, token_counts, toxic_spans, whitening
from cinelake.llm import token_files as files
from cinelake.sources.scratch import checkpoint_root
from cinelake.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from training."""
    return latent_words.score_texts(read_table(spark, folder, "documents"), _fold(7) == 2)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is over 2,048 of them."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return sentence_pieces.encode_documents(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    return contamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return shingle_join.shingle_groups(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxic spans and a score for every document; a fifth of the labels is held out."""
    return toxic_spans.score_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _fold(5) == 0
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, learnt from the languages of the documents."""
    documents = read_table(spark, folder, "documents")
    return language_id.page_languages(read_table(spark, folder, "pages"), documents)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label that point almost the same way."""
    return close_vectors.vector_groups(read_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 leading principal components, in 64ths, with unit variance."""
    return whitening.whitening_report(read_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files written from the corpus."""
    written = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    files.write_token_files(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), written)
    return files.read_token_files(spark, written).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    documents = read_table(spark, folder, "documents")
    return token_alignment.alignment_report(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
