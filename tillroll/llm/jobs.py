"""Jobs over a folder of ``<table>.parquet`` files, ``(spark, data_dir) -> DataFrame``.

Each applies one operator of this package, with its usual parameters, to a
whole table. Tokenizer files are looked up in the folder ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (byte_pairs, lines, near_copies, neighbours, packing, page_text, personal_data, quality,
                          token_counts, token_files, toxicity)
from tillroll.llm.tokenizing import tokenizer_file

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(_table(spark, data_dir, "pages"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and of greedy longest-match tokens per document."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_text()
    return token_counts.token_counts(_table(spark, data_dir, "documents"), ranks)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    return token_files.token_file_index(_table(spark, data_dir, "documents"), definition, end_id=1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    docs = _table(spark, data_dir, "documents")
    return quality.score_documents(docs, quality.fit(docs, _table(spark, data_dir, "labels")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return lines.drop_repeated_lines(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, each with its sequence and its offset there."""
    definition = tokenizer_file("byte_bpe_50k.json").read_text()
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), definition, 0, SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests, SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = _table(spark, data_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit(personal_data.training_windows(docs)))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_text()
    return byte_pairs.round_trip(_table(spark, data_dir, "documents"), ranks)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one (vec_id divisible by 100)."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document."""
    found = near_copies.near_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_documents(docs, toxicity.fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words", "n_terms", "weight")
