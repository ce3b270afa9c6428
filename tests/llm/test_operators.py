"""The operators on small tables with odd rows, and end to end on a sample table."""

import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm import (byte_pairs, lines, near_copies, neighbours, packing, page_text, personal_data, quality,
                          token_counts, token_files)
from tillroll.llm.tokenizing import tokenizer_file

LONG = "one two three four five six seven eight"
ROWS = [(1, f"{LONG}\nshort\n"), (2, f"{LONG} nine\nshort"), (3, "one two 3 four five six seven eight\nother\n\n"),
        (4, None), (5, ""), (5, "again"), (6, "again"), (6, "again"), (None, "no id"), (7, "w " * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n", F.lit(1))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_lines_go_and_rows_stay(docs, empty):
    got = sorted(((r.doc_id or 0, r.text) for r in lines.drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(0, "no id"), (1, f"{LONG}\nshort\n"), (2, ""), (3, "other\n\n"), (4, None), (5, ""),
                          (5, "again"), (6, ""), (6, ""), (7, "w " * 3000)], key=str)
    assert lines.drop_repeated_lines(empty).count() == 0


def test_extra_columns_of_any_name_stay(docs):
    names = ["gone", "row", "doc", "text_hash", "id", "hash", "_id", "n_dropped", "word", "score"]
    extra = docs.withColumns({name: F.lit(name) for name in names})
    cut = lines.drop_repeated_lines(extra)
    assert sorted(cut.columns) == sorted(extra.columns)
    assert {tuple(row) for row in cut.select([name for name in names if name != "n_dropped"]).collect()} == {
        tuple(name for name in names if name != "n_dropped")}
    kept = near_copies.one_of_each(extra)
    assert kept.columns == extra.columns and {tuple(row) for row in kept.select(names).collect()} == {tuple(names)}


def test_long_lines_repeat_with_a_fifth_of_their_words_changed(spark):
    line = [f"word{i}" for i in range(20)]
    spread = [word if i % 5 else f"new{i}" for i, word in enumerate(line)]  # four words changed
    shifted = ["more", *line[:9], *line[10:], "end"]  # two added, one left out
    too_far = [word if i % 4 else f"far{i}" for i, word in enumerate(line)]  # five words changed
    rows = [(i, " ".join(words)) for i, words in enumerate((line, spread, shifted, too_far))]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dropped for r in got} == {0: 0, 1: 1, 2: 1, 3: 0}


def test_near_copies_of_odd_rows(docs, empty):
    got = {(r.doc_id, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert {(4, 4), (5, 4), (5, 5), (6, 5), (None, None)} <= got
    kept = near_copies.one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} >= {1, 4, 5, 7, None} and kept.filter("doc_id = 6").count() == 0
    assert near_copies.near_copies(empty).count() == 0


def test_links_join_all_fingerprints_within_the_distance(spark):
    base = 0x0123456789ABCDEF
    prints = [base, base ^ 3, base ^ 3 ^ (5 << 40), base ^ (7 << 20), ~base & (1 << 63) - 1]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {frozenset(row) for row in near_copies.linked_fingerprints(frame, 2).collect()}
    assert found == {frozenset(p) for p in product(prints, prints) if p[0] != p[1] and (p[0] ^ p[1]).bit_count() <= 2}


def test_tokens_of_odd_rows(docs, empty):
    word, byte = (tokenizer_file(name).read_text() for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    index = token_files.token_file_index(docs, word, 1).orderBy("start").collect()
    assert [r.doc_id for r in index] == sorted((i for i, _ in ROWS), key=lambda i: i or 0)
    assert [r.start for r in index] == np.cumsum([0] + [r.n_tokens for r in index])[:-1].tolist()
    pieces = packing.pack(packing.token_pieces(docs, byte, 0, 64), 64).collect()
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    assert sum(r.length for r in pieces) == sum(len(r.ids) // 4 for r in pieces)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_text()
    back = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in back) == sorted(text or "" for _, text in ROWS)
    assert {r.n_words for r in token_counts.token_counts(docs, ranks).filter("doc_id in (4, 7)").collect()} == {0, 3000}
    assert token_files.token_file_index(empty, word, 1).count() == 0
    assert packing.pack(packing.token_pieces(empty, byte, 0, 64), 64).count() == 0
    assert byte_pairs.round_trip(empty, ranks).count() == 0


def test_round_trip_encodes_and_decodes_in_one_worker(docs):
    """Two workers a core would each keep the tables of encoding or decoding."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_text()
    tripped = byte_pairs.round_trip(docs, ranks)
    assert tripped._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    counts = {r.doc_id: len(r.token_ids) for r in byte_pairs.encode(docs, ranks).collect()}
    assert {r.doc_id: r.n_tokens for r in tripped.collect()} == counts


def test_quality_without_labels_and_personal_data_of_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for frame in (docs, empty):
        assert quality.score_documents(frame, quality.fit(frame, labels)).count() == frame.count()
        model = personal_data.fit(personal_data.training_windows(frame))
        assert personal_data.find_personal_data(frame, model).count() == frame.count()
        assert personal_data.mask_personal_data(frame, model).columns == frame.columns
    assert [r.doc_id for r in quality.keep_good(docs, labels).collect()] == []


def test_frames_of_a_host_are_deleted(spark):
    frame = "<div>Welcome to the shop</div><div>{}</div><div>Call us any time</div>"
    texts = ["A long text about apples and how to keep them fresh", "Pears are another matter and need much more care"]
    rows = [(i, f"http://shop.example/fruit/{i}", frame.format(text)) for i, text in enumerate(texts)]
    rows += [(2, None, None), (3, "http://other.example/", frame.format("alone"))]
    got = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "", 3: "Welcome to the shop\n\nalone\n\nCall us any time"}


def test_short_pages_in_a_long_frame_lose_it(spark, docs):
    frame = "".join(f"<div>Part {i} of a long menu that every page repeats</div>" for i in range(20))
    rows = [(i, f"http://long.example/{i}", f"{frame}<div>Note {i}</div>") for i in range(3)]
    rows += [(i, f"http://copy.example/{i}", f"{frame}<div>Note</div>") for i in (3, 4)]  # copies keep their text
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert [got[i] for i in range(3)] == ["Note 0", "Note 1", "Note 2"] and got[3] == got[4] and got[3].count("menu") == 20
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_neighbours_reach_recall_and_ignore_unusable_vectors(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.1"), "embeddings.parquet"))
    odd = spark.createDataFrame([(100, None), (200, [0.0] * 64), (300, [float("nan")] * 64)],
                                "vec_id long, embedding array<float>")
    table = table.select("vec_id", "embedding").filter("vec_id not in (100, 200, 300)").unionByName(odd)
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()
    rows = [r for r in table.collect() if r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    near, hits = {}, 0
    for r in found:
        near.setdefault(r.query_id, {})[r.vec_id] = r.score
    queries = ids[ids % 100 == 0]
    assert set(near) == set(queries.tolist())
    for query in queries:
        distance = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        hits += len(near[query].keys() & set(ids[best].tolist()))
    assert hits >= 0.9 * 10 * len(queries)
