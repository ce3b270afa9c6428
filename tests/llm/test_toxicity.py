"""Toxicity: folding, exception phrases and learning, on made-up texts."""

import random

import pytest

from tillroll.llm import toxicity
from tillroll.llm.toxicity import Lexicon, folded_words, weight_in

PLAIN = "the house stands by the river and many people walk along it every day with their dogs".split()


def test_look_alikes_digits_and_accents_fold_to_the_same_word():
    assert len({tuple(folded_words(word)) for word in ("Idiot", "1d10t", "іdіоt", "ïdiôt", "ｉｄｉｏｔ", "!idiot?")}) == 1
    assert folded_words("loser") == folded_words("10ser") == folded_words("l0s€r".replace("€", "e"))
    assert folded_words(None) == folded_words(" \n..") == []


def test_terms_in_exception_phrases_do_not_count():
    lexicon = Lexicon({" trash": 2.0, " idiot ": 3.0}, frozenset({" trash can "}))
    automaton = lexicon.automaton()
    assert weight_in(automaton, folded_words("the trash can is full")) == (0.0, 0)
    assert weight_in(automaton, folded_words("trash trash can, you idiot")) == (5.0, 2)
    assert weight_in(automaton, folded_words("idiots")) == (0.0, 0)
    assert weight_in(None, ["idiot"]) == (0.0, 0)


@pytest.fixture(scope="module")
def texts():
    """Texts of plain words; every third one insults, some with digits, and some clean ones have a trash can."""
    draw = random.Random(5)
    rows = []
    for i in range(900):
        words = draw.choices(PLAIN, k=draw.randint(8, 60)) + [f"x{i}"]
        toxic = i % 3 == 0
        if toxic:
            words[draw.randrange(len(words)):0] = draw.choices(["idiot", "1diot", "trash", "vermin"])
        elif i % 20 == 1:
            words[3:3] = ["trash", "can"]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in texts if i % 5], "doc_id long, toxic int")
    lexicon = toxicity.fit(docs, labels)
    scores = {row.doc_id: row.score for row in toxicity.score_documents(docs, lexicon).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in texts if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert " trash can " in lexicon.exceptions


def test_odd_rows_and_missing_labels(spark, texts):
    rows = [(1, None), (1, None), (2, ""), (None, "idiot"), (3, "idiot " * 100_000)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS weight")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert [row.score for row in toxicity.score_documents(odd, toxicity.fit(odd, none)).collect()] == [0.0] * 5
    found = toxicity.score_documents(odd, Lexicon({" idiot": 2.0})).collect()
    assert sorted((row.doc_id or 0, row.n_terms) for row in found) == [(0, 1), (1, 0), (1, 0), (2, 0), (3, 100_000)]
    assert toxicity.score_documents(odd.limit(0), toxicity.fit(odd.limit(0), none)).count() == 0
