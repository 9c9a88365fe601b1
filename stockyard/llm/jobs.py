"""One job per text operator: each takes (spark, root) and reads the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.conversation_trie import graft_openings, ordered_turns, prefix_trie
from stockyard.llm.exact_dedup import mark_copies
from stockyard.llm.jaccard_join import link_similar
from stockyard.llm.language_model import score_texts
from stockyard.llm.languages import identify_languages
from stockyard.llm.mixing import mix_plan
from stockyard.llm.packing import pack, token_pieces
from stockyard.llm.common import fold
from stockyard.llm.quality import score_quality
from stockyard.llm.sharding import assign_shards
from stockyard.llm.simhash import mark_near_copies
from stockyard.llm.token_alignment import align_tokens
from stockyard.llm.toxicity import score_toxicity
from stockyard.llm.vector_search import top_inner_products

SHARD_BYTES = 64 << 20
SEQUENCE_TOKENS = 1024


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the document sources at weights 1, 2, 3 takes of every document."""
    return mix_plan(_read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their places in packed sequences."""
    pieces = token_pieces(_read(spark, root, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with the shard's rows and bytes."""
    return assign_shards(_read(spark, root, "documents"), SHARD_BYTES).drop("text_key")


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return mark_copies(_read(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return mark_near_copies(_read(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def find_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text alone."""
    return identify_languages(_read(spark, root, "documents"), folds=3, held_out=1).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"))


def find_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_inner_products(_read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a word baseline and a context tree."""
    return score_texts(_read(spark, root, "documents"), folds=10, held_out=0).drop("text_key")


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality from 0 to 1, and whether it reaches one half."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    return score_quality(docs, labels, folds=3, held_out=1).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, and whether it reaches 0.3."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    return score_toxicity(docs, labels, folds=4, held_out=2).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common its links are."""
    return align_tokens(_read(spark, root, "documents"), tokenizer_path(),
                        tokenizer_path("piece_bpe_32k.model"))


def fold_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, each given the opening of its hundred's first.

    How many turns it takes over, from none to five, depends on a hash of its id.
    """
    turns = graft_openings(ordered_turns(_read(spark, root, "conversations")),
                           opening_of=F.col("conv_id") - F.col("conv_id") % 100,
                           turns_taken=F.crc32(F.col("conv_id").cast("string")) % 6)
    return prefix_trie(turns)


def link_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of texts that share nine tenths of their word shingles."""
    return link_similar(_read(spark, root, "documents"), shingle=3, percent=90)
