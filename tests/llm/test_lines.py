"""Repeated lines against a comparison of every line with all earlier ones."""

import random
import time
from pathlib import Path

from tillroll.llm import lines


def _edits(a: list[str], b: list[str]) -> int:
    above = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        row = [i]
        for j, other in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
        above = row
    return above[-1]


def _repeats(line: str, earlier: str) -> bool:
    a, b = line.split(" "), earlier.split(" ")
    most = max(len(a), len(b)) // lines.WORDS_PER_EDIT
    return line == earlier or (min(len(a), len(b)) >= lines.MIN_WORDS and abs(len(a) - len(b)) <= most
                               and _edits(a, b) <= most)


def _edited(words: list[str], rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(rng.randint(0, len(words) // 4 + 1)):
        at = rng.randrange(len(words))
        kind = rng.choice(("add", "drop", "change"))
        if kind == "add":
            words.insert(at, rng.choice("xyz"))
        elif kind == "change":
            words[at] = rng.choice("uvwxyz")
        elif len(words) > 1:
            del words[at]
    return words


def test_same_lines_go_as_by_comparing_all(spark):
    rng = random.Random(1)
    first = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.randint(3, 45))] for _ in range(25)]
    rows = [(i, " ".join(_edited(rng.choice(first), rng))) for i in range(400)]
    expected = {i for i, line in rows if any(_repeats(line, earlier) for _, earlier in rows[:i])}
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id for row in found.filter("n_dropped > 0").collect()} == expected
    assert 100 < len(expected) < 390


def test_lines_that_share_one_phrase_are_not_paired(spark, tmp_path):
    """A common pair of words alone makes no candidates, however many lines have it."""
    rng = random.Random(2)
    rows = [(i, " ".join(["extraordinarily", "commonplace", *(f"w{rng.randrange(10 ** 9)}" for _ in range(20))]))
            for i in range(600)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("n_dropped > 0").count() == 0
    keyed = spark.createDataFrame([(i, i, 22, 2, [7, 1000 + i]) for i in range(600)],
                                  "number long, place long, n_words int, needed int, keys array<long>")
    assert lines._with_shared_keys(keyed, str(tmp_path)).count() == 0


def test_short_lines_go_as_by_comparing_all(spark):
    """In five words one changed word can break all triples."""
    rng = random.Random(3)
    first = [[rng.choice("abcdefgh") for _ in range(rng.randint(4, 7))] for _ in range(60)]
    rows = [(i, " ".join(_edited(rng.choice(first), rng))) for i in range(300)]
    expected = {i for i, line in rows if any(_repeats(line, earlier) for _, earlier in rows[:i])}
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id for row in found.filter("n_dropped > 0").collect()} == expected


def test_lines_of_common_word_pairs_are_not_compared(spark, monkeypatch):
    """In lines of few different words, every pair of neighbours is in many lines by chance."""
    rng, compared = random.Random(4), []
    rows = [(i, " ".join(f"w{rng.randrange(40)}" for _ in range(25))) for i in range(600)]
    search = lines.near_repeats
    monkeypatch.setattr(lines, "near_repeats", lambda chosen, *rest: compared.append(chosen.count()) or search(chosen, *rest))
    lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert compared[0] < 300


def test_only_wanted_rows_are_marked(spark):
    """Rows that need no shuffle stay apart from those that do, and no wanted row is missed."""
    rows = spark.range(20_000).withColumnRenamed("id", "number")
    marked = lines._mapped(rows, rows.filter("number % 50 = 0"), "number")
    assert marked.count() == 20_000
    assert marked.filter("number % 50 = 0 AND NOT mapped").count() == 0
    assert marked.filter("number % 50 != 0 AND mapped").count() < 50


def _shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_steps_leave_no_shuffle_files(spark):
    """The steps before the last one are written, so what they shuffled needn't stay on disk."""
    docs = spark.createDataFrame([(i, f"one line of words\nanother line of words {i % 7}") for i in range(50)],
                                 "doc_id long, text string")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    there, before = _shuffle_files(spark), spark.conf.get(setting)
    found = lines.drop_repeated_lines(docs)
    for _ in range(50):  # files are deleted in the background
        left = _shuffle_files(spark) - there
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(setting) == before
    assert found.agg({"n_dropped": "sum"}).first()[0] == 98  # all but the first document's two lines
