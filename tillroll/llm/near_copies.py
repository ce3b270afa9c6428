"""Near-copies of documents by SimHash fingerprints and ball hashing.

Fingerprints within a few bits of each other are found by a meeting in the
middle: every distinct fingerprint emits all variants within half the distance,
and two fingerprints within the distance have a variant in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.context import new_run_folder
from tillroll.operators.graphs import connected_components
from tillroll.operators.skew import lookup

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    with fewer words has one shingle of them all; without words it is 0. A bit
    is set if it is set in more than half of the shingles' hashes."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(found))
    starts, ends = starts[:len(found) - size + 1], ends[size - 1:]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        spans = map(slice, starts[i:i + (1 << 16)].tolist(), ends[i:i + (1 << 16)].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, text_hash and fingerprint (its 64 bits as a long)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        compute, "doc_id long, text_hash long, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values differing
    in ``max_bits`` bits or fewer, directly or through others.

    All fingerprints that share a variant lie within ``max_bits`` of each other
    and there are no more of them than a fingerprint has variants, so linking
    each to the one before it connects them. ``max_bits`` must be even: only
    then is half of it a whole number of bits."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(mask - (mask >> 63 << 64)) for mask in masks])
    variants = prints.select("fingerprint", F.explode(
        F.transform(masks, lambda mask: F.col("fingerprint").bitwiseXOR(mask))).alias("variant"))
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    pairs = variants.select(F.col("fingerprint").alias("a"), before.alias("b")).filter(F.col("b").isNotNull())
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and component: the smallest doc_id that it
    reaches over links between fingerprints at most ``max_bits`` bits apart.

    One row per row of ``docs`` (doc_id, text). A missing text counts as empty;
    empty texts are copies of each other. Documents without a doc_id keep a
    NULL there and name no component unless nothing else is in it."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-copies")
    fingerprints(docs, shingle_words).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    components = connected_components(linked_fingerprints(distinct, max_bits))
    members = components.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(lowest, "component").select("fingerprint", "component_id")
    classes = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "n")
    return lookup(prints, classes, "fingerprint", prints.count()).select(
        "doc_id", "fingerprint", "component_id", "text_hash")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-copies: of each component, the row with its
    smallest doc_id stays. Rows without a doc_id stay too, and a row that is
    there twice, doc_id and text alike, counts as one document."""
    found = near_copies(docs, shingle_words, max_bits).filter(F.col("doc_id") != F.col("component_id"))
    copies = found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(copies, ["id", "hash"], "left_anti").select("row.*")
