"""The operators' inner parts against brute force and round trips, without Spark."""

import base64
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tillroll.llm import near_copies, packing, page_text, personal_data, quality, token_files
from tillroll.llm.byte_pairs import MergeReplay
from tillroll.llm.token_counts import PieceCounter, rank_table
from tillroll.llm.tokenizing import TextEncoder
from tillroll.llm.units import PRE_TOKENS, words

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD_TEXTS = ["", " ", "a", "  two  spaces ", "line\nline\n\nline \n x", "don't 's I'LL", "Ünïcode ß İ Σς é.", "x" * 3000,
             "a b c\x1cd\x85e", "<|endoftext|> <|startoftext|>", "日本語 テキスト 🙂🙂", "the&&& THE!! of%%%", "1234 12.5%"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unit_wise_ids_equal_those_of_the_whole_text(name):
    from tokenizers import Tokenizer
    definition = (FOLDER / name).read_text()
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    encoder = TextEncoder(definition)
    for text in ODD_TEXTS + [" ".join(ODD_TEXTS)]:
        assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_merge_replay_equals_the_reference_encoder():
    import regex
    import tiktoken
    ranks = rank_table((FOLDER / "byte_bpe_50k.tiktoken").read_text())
    other = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    replay = MergeReplay(ranks)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("aabcdehinorst ") for _ in range(200)) for _ in range(50)]
    for text in texts:
        parts = [part.encode() for part in regex.findall(PRE_TOKENS, text)]
        assert [i for ids in replay.encode(parts) for i in ids] == other.encode_ordinary(text)


def test_piece_counter_equals_greedy_matching():
    vocabulary = [b"a", b"b", b"c", b"ab", b"abcab", b"bca", b"cc"]
    counter = PieceCounter(vocabulary)
    rng = random.Random(2)
    for _ in range(500):
        word = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 12)))
        at = count = 0
        while at < len(word):
            at += max(len(token) for token in vocabulary if word.startswith(token, at))
            count += 1
        assert counter.count(word) == count
    assert counter.count(b"axb") == 1


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 700_000])
def test_token_blocks_round_trip_from_every_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 40_000)
    segment = token_files.encode_segment([1], [ids], 0, 0)
    assert token_files.decode_segment(segment).tolist() == ids.tolist()
    frequencies = np.frombuffer(segment["frequencies"], "<u4").astype(np.uint64)
    for block in segment["blocks"]:
        whole = token_files.decode_block(block, frequencies)
        for k, step in enumerate(block["steps"]):
            assert (token_files.decode_block(block, frequencies, k) == whole[step * block["lanes"]:]).all()
    if n:
        segment["blocks"][0]["checksum"] ^= 1
        with pytest.raises(ValueError):
            token_files.decode_segment(segment)


def test_packing_fills_sequences_without_gaps():
    lengths = np.random.default_rng(3).integers(1, 101, 5000)
    sequence, offset = packing.place_pieces(lengths, 100)
    for number in np.unique(sequence):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == np.concatenate([[0], np.cumsum(lengths[own])[:-1]]).tolist()
        assert lengths[own].sum() <= 100
    assert len(np.unique(sequence)) <= 1.005 * lengths.sum() / 100 + 1


def test_common_lines_are_longest_and_in_order():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = page_text.common_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_page_lines_know_their_place():
    html = ("<body><header>Top</header><nav><li>Menu</nav><article><h1>A &amp; B</h1><p>one<br>two<p>three"
            "<div class='cookie-notice'>ok?</div><script>'</p>'</script><section id=comments><p>hi</section></article>"
            "<div>loose</div>")
    lines = page_text.page_lines(html)
    assert [text for text, kind in lines if kind == page_text.ARTICLE] == ["A & B", "one two", "three"]
    assert [text for text, kind in lines if kind == page_text.OPEN] == ["loose"]
    assert page_text.page_lines(None) == page_text.page_lines("") == []


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><article><p>{}</p></article>",  # the head isn't closed
    "<body class='has-sidebar'><div class=sidebar>x</div><article><p>{}</p></article></body>",
    "<body><article class='post comments-open'><p>{}</p></article></body>",
    "<body><form action=/><input name=q><nav>Menu</nav><article><p>{}</p></article></form></body>",
    "<body><article><p id='market-share'>{}</p><div class=share-buttons>Tweet</div></article></body>",
    "<body><article><section id=related-work><h2 id=social>{}</h2></section><article class=comment>Nice!</article></article>",
])
def test_an_article_is_found_on_ordinary_pages(page):
    lines = page_text.page_lines(page.format("Some text."))
    assert [line for line, kind in lines if kind == page_text.ARTICLE] == ["Some text."]


def test_repeated_words_and_lines():
    for text in ("a b c a b c", "a a a a", "x y", "", "a b c d a b c"):
        found = words(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        assert quality.repeated_words(quality._hashes(found)) == len(covered)
    assert quality.repeated_lines("a\n\n\na\n \nb") == 1


def test_fingerprints_of_odd_texts():
    assert near_copies.fingerprint(None) == near_copies.fingerprint(" \n") == 0
    assert near_copies.fingerprint("One TWO") == near_copies.fingerprint("one\ttwo ")


# All addresses and numbers below are made up for the tests.
def test_rule_spans_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("ab@@.-+ 12é") for _ in range(30))
        assert [s[1:] for s in personal_data.rule_spans(text) if s[0] == 0] == [m.span() for m in email.finditer(text)]
    text = "ip 10.0.0.255 10.0.0.256 card 4111 1111 1111 1111 4111 1111 1111 1112 phone +1 (555) 555-0100"
    assert [text[a:b] for _, a, b in personal_data.rule_spans(text)] == [
        "10.0.0.255", "+1 (555) 555-0100"]  # the card numbers run together, which makes neither valid


def _made_up_windows(rng, n):
    def digits(k):
        return "".join(rng.choice("0123456789") for _ in range(k))

    out = []
    for _ in range(n):
        card = digits(15)
        card += next(d for d in "0123456789" if personal_data.luhn(card + d))
        out += [card, f"user.{digits(2)}@mail{digits(1)}.example.com", f"+1 ({digits(3)}) 555-{digits(4)}",
                ".".join(str(rng.randint(1, 255)) for _ in range(4)), f"2024-0{digits(1)}", f"v{digits(5)}x"]
    return out


def test_segment_model_finds_held_out_spans_and_other_notations():
    model = personal_data.fit(_made_up_windows(random.Random(6), 60))
    right = total = 0
    for window in _made_up_windows(random.Random(7), 60):
        text = f"some text {window} and more"
        truth, found = set(personal_data.rule_spans(text)), set(model.spans(text))
        right += truth == found
        total += 1
    assert right >= 0.9 * total
    assert personal_data.fit([]).spans("+1 (555) 555-0100") == []


def test_segment_model_finds_spaced_notations_among_words():
    # All addresses and numbers here are made up for the test.
    rng = random.Random(8)
    seen = [f"write to {window} or call" for window in _made_up_windows(rng, 40)]
    seen += [f"call +49 {rng.randint(30, 999)} {rng.randint(10**6, 10**7 - 1)} or write" for _ in range(40)]
    model = personal_data.fit(seen)
    for held_out in ("jane.doe @ example.com", "+49 30 / 1234567", "0170 - 1234567"):
        text = f"some text {held_out} and more"
        assert [text[a:b] for _, a, b in personal_data.all_spans(text, model)[1]] == [held_out]
    assert personal_data.all_spans("in 2019 / 2020 some were @ home", model)[1] == []


def test_a_model_without_any_sample_knows_other_notations():
    # All addresses and numbers here are made up for the test.
    model = personal_data.fit(personal_data.made_up_windows())
    held_out = ["555-123-4567", "555.123.4567", "0049 30 1234567", "4111.1111.1111.1111", "jane.doe (at) example.com",
                "10 . 0 . 0 . 1", "(555) 123 4567", "030/1234567", "info[at]shop.example.com", "4111 1111 1111 1111",
                "+44 20 7946 0018", "j_smith @ mail.example.org", "192 . 168 . 1 . 20", "0170 - 1234567"]
    found = [[text[a:b] for _, a, b in personal_data.all_spans(text, model)[1]]
             for text in (f"Please note {span} for later use" for span in held_out)]
    assert sum(spans == [span] for spans, span in zip(found, held_out)) >= 0.9 * len(held_out), found
    for harmless in ("2024-01-15", "15.01.2024", "978-3-16-148410-0", "2019 / 2020", "1,234,567", "version 1.2.34", "12-3456",
                     "some were @ home", "room 101", "pages 110-125"):
        assert personal_data.all_spans(f"Please note {harmless} for later use", model)[1] == [], harmless


def test_rank_file_is_read_whole():
    text = base64.b64encode(b"a").decode() + " 0\n" + base64.b64encode(b" b").decode() + " 1\n"
    assert rank_table(text) == {b"a": 0, b" b": 1}
