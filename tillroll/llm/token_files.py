"""Token ids in compressed files: a static range asymmetric numeral system.

A file holds segments of about four million tokens in ascending document
order. A segment has one frequency table, shared by its blocks. Each block is
coded by itself in interleaved lanes, with checkpoints from which decoding can
start in the middle and a checksum of its ids. Files are Parquet with one row
per segment, so writing is atomic per task and segments decode in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.context import new_run_folder
from tillroll.llm.tokenizing import text_encoder

SCALE = 20  # frequencies of a segment add up to 2 ** SCALE
LOW = 1 << 31  # states stay in [LOW, LOW << 32)
LANES = 1024
BLOCK_TOKENS = 1 << 19
SEGMENT_TOKENS = 1 << 22
CHECKPOINT_STEPS = 256

SEGMENT = ("part int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, "
           "frequencies binary, blocks array<struct<n_tokens: int, lanes: int, checksum: long, words: binary, "
           "steps: array<int>, offsets: array<int>, states: array<binary>>>")
_ARROW_SEGMENT = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([
        ("n_tokens", pa.int32()), ("lanes", pa.int32()), ("checksum", pa.int64()), ("words", pa.binary()),
        ("steps", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("states", pa.list_(pa.binary()))])))])


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Counts (all positive) scaled to add up to 2 ** SCALE, none below one."""
    total = 1 << SCALE
    if len(counts) > total:
        raise ValueError(f"over {total} different tokens in one segment")
    scaled = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    over = int(scaled.sum()) - total
    order = np.argsort(-scaled, kind="stable")
    while over > 0:  # ones were rounded up; the largest entries pay
        spare = np.minimum(scaled[order] - 1, np.maximum(1, scaled[order] // 8))
        paid = np.minimum(spare, np.maximum(0, over - (np.cumsum(spare) - spare)))
        scaled[order] -= paid
        over -= int(paid.sum())
    scaled[order[0]] -= over
    return scaled.astype(np.uint64)


def encode_block(symbols: np.ndarray, frequencies: np.ndarray) -> dict:
    """Code a block of symbol numbers (places in the frequency table).

    Symbol i belongs to lane i modulo the lane count. Coding runs from the
    last step to the first, so that decoding runs forwards."""
    starts = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    lanes = int(min(LANES, max(1, len(symbols) // 64)))
    states = np.full(lanes, LOW, np.uint64)
    steps = -(-len(symbols) // lanes)
    emitted: list[np.ndarray] = []
    saved = []
    scale, half = np.uint64(SCALE), np.uint64(32)
    ceiling = np.uint64((LOW >> SCALE) << 32)
    for step in range(steps - 1, -1, -1):
        row = symbols[step * lanes:(step + 1) * lanes]
        f, state = frequencies[row], states[:len(row)]
        full = state >= ceiling * f
        emitted.append(state[full].astype(np.uint32))
        state = np.where(full, state >> half, state)
        quotient = state // f
        states[:len(row)] = (quotient << scale) + (state - quotient * f) + starts[row]
        if step % CHECKPOINT_STEPS == 0:
            saved.append((step, len(emitted), states.astype("<u8").tobytes()))
    emitted.reverse()
    before = np.concatenate([[0], np.cumsum([len(words) for words in emitted], dtype=np.int64)])
    saved.reverse()
    return {"n_tokens": len(symbols), "lanes": lanes,
            "words": np.concatenate(emitted).astype("<u4").tobytes() if emitted else b"",
            "steps": [step for step, _, _ in saved],
            "offsets": [int(before[len(emitted) - count]) for _, count, _ in saved],
            "states": [state for _, _, state in saved]}


def decode_block(block: dict, frequencies: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """Symbol numbers of a block from the given checkpoint to its end."""
    if not block["n_tokens"]:
        return np.empty(0, np.int64)
    starts = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    symbol_at = np.repeat(np.arange(len(frequencies)), frequencies.astype(np.int64))
    lanes, step = block["lanes"], block["steps"][checkpoint]
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    at = block["offsets"][checkpoint]
    states = np.frombuffer(block["states"][checkpoint], "<u8").astype(np.uint64)
    out = np.empty(block["n_tokens"] - step * lanes, np.int64)
    scale, half, mask, low = np.uint64(SCALE), np.uint64(32), np.uint64((1 << SCALE) - 1), np.uint64(LOW)
    for begin in range(0, len(out), lanes):
        width = min(lanes, len(out) - begin)
        state = states[:width]
        slot = state & mask
        symbol = symbol_at[slot.astype(np.int64)]
        out[begin:begin + width] = symbol
        state = frequencies[symbol] * (state >> scale) + slot - starts[symbol]
        empty = np.flatnonzero(state < low)
        state[empty] = (state[empty] << half) | words[at:at + len(empty)]
        at += len(empty)
        states[:width] = state
    return out


def encode_segment(doc_ids: list, ids: list[np.ndarray], part: int, start: int) -> dict:
    tokens = np.concatenate(ids) if ids else np.empty(0, np.int32)
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    place_of = np.cumsum(counts > 0) - 1
    places = place_of[tokens]
    frequencies = frequency_table(counts[symbols]) if len(symbols) else np.empty(0, np.uint64)
    blocks = []
    for begin in range(0, len(tokens), BLOCK_TOKENS):
        end = begin + BLOCK_TOKENS
        blocks.append(encode_block(places[begin:end], frequencies)
                      | {"checksum": zlib.crc32(tokens[begin:end].astype("<u4").tobytes())})
    return {"part": part, "start": start, "n_tokens": len(tokens), "doc_ids": doc_ids,
            "doc_tokens": [len(x) for x in ids], "symbols": symbols.astype("<u4").tobytes(),
            "frequencies": frequencies.astype("<u4").tobytes(), "blocks": blocks}


def decode_segment(segment: dict) -> np.ndarray:
    """All token ids of a segment; raises ValueError where a checksum differs."""
    symbols = np.frombuffer(segment["symbols"], "<u4")
    frequencies = np.frombuffer(segment["frequencies"], "<u4").astype(np.uint64)
    out = []
    for block in segment["blocks"]:
        ids = symbols[decode_block(block, frequencies)].astype("<u4")
        if zlib.crc32(ids.tobytes()) != block["checksum"]:
            raise ValueError(f"damaged block in part {segment['part']} at token {segment['start']}")
        out.append(ids)
    return np.concatenate(out) if out else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each document and
    write the ids in ascending doc_id order, missing ids first.

    A missing text counts as empty. Only the text is shuffled, by doc_id range;
    each task then tokenizes and codes its range in one pass, holding one
    segment (or one document, if longer) at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, ids, held, start = [], [], 0, 0

        def segment():
            return pa.RecordBatch.from_pylist([encode_segment(doc_ids, ids, part, start)], _ARROW_SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.append(encoder.ids(text.as_py()), np.int32(end_id))
                if held and held + len(tokens) > SEGMENT_TOKENS:
                    yield segment()
                    start += held
                    doc_ids, ids, held = [], [], 0
                doc_ids.append(doc_id)
                ids.append(tokens)
                held += len(tokens)
        if held:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SEGMENT).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """Documents of written token files: doc_id, start (ids before it in the
    whole set) and ids (binary, little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(T._parse_datatype_string(SEGMENT)).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                            ("ids", pa.binary())])
        for batch in batches:
            for i in range(batch.num_rows):
                segment = batch.slice(i, 1).to_pylist()[0]
                ids = decode_segment(segment)
                ends = np.cumsum(segment["doc_tokens"], dtype=np.int64)
                begins = ends - np.array(segment["doc_tokens"], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), segment["part"], np.int32)), pa.array(segment["doc_ids"], pa.int64()),
                    pa.array(begins + segment["start"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())], schema=schema)

    # One row per written file.
    sizes = sorted(tuple(row) for row in files.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0] + [size for _, size in sizes]).tolist()
    offsets = spark.createDataFrame([(part, offset) for (part, _), offset in zip(sizes, before)],
                                    "part int, before long")
    docs = files.mapInArrow(decode, "part int, doc_id long, start long, ids binary")
    return (docs.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def token_file_index(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` to a folder of their own and return,
    from the files read back, each document's place, length and checksum."""
    path = new_run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, definition, end_id, path)
    back = read_token_files(docs.sparkSession, path)
    return back.select("doc_id", "start", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
