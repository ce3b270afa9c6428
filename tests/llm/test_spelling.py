"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from tillroll.llm import spelling
from tillroll.llm.spelling import LetterTrie, Words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def drawn_words(count: int) -> list[str]:
    draw = random.Random(3)
    found = {"".join(draw.choices("abzé", k=draw.randint(6, 9))) for _ in range(count)}
    return sorted(found | {"a" * 300, "a" * 301, "a" * 299 + "b"})


def test_trie_finds_all_near_words():
    words = drawn_words(900)
    trie = LetterTrie(words, [5] * len(words), 6)
    found = [(words[i], trie.names[j]) for part in trie.near(Words(words)) for i, j in zip(*part)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_equal_brute_force(spark):
    draw = random.Random(4)
    words = drawn_words(250)
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)).title() for _ in range(60)]
    texts.append(" ".join(["kolumn"] * 5 + ["column"] * 30 + ["columns"] * 200))  # a chain of forms
    rows = [(text, 1) for text in [*texts, None, "", "123 ..", "short words only", texts[0]]]
    n = Counter(word for text, _ in rows for word in (text or "").encode().lower().decode().split())
    n = {word: count for word, count in n.items() if len(word) >= 6 and count >= 5 and word.isalpha()}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    best = {word: min(found, key=lambda other: (-n[other], other)) for word, found in near.items() if found}
    form = {word: other for word, other in best.items() if n[other] >= 5 * n[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(word, form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}
    docs = spark.createDataFrame(rows, "text string, word int")
    assert {tuple(row) for row in spelling.spelling_variants(docs).collect()} == want
    assert root("kolumn") == "columns"
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
