"""Personal data in texts: exact rules, and a segment model for other notations.

Rules find e-mail and IP addresses, card and phone numbers in their usual form.
A semi-Markov conditional random field then looks at whole candidate spans
around digits and at signs. One dynamic program over spans of bounded length
chooses their borders and kinds together. It is trained on what the rules find
in a bounded sample, on made-up addresses and numbers, so that it knows all kinds
whatever the sample holds, and on copies of both in other notations.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents of which the model's training windows are taken, and windows at most.
SAMPLE_DOCS = 5000
SAMPLE_WINDOWS = 500
MAX_TOKENS = 16  # of a span
REACH = 2  # words that a window has on both sides of one with a digit or at sign
MARGIN = 2.0  # log odds by which a span must beat plain text

Span = tuple[int, int, int]  # kind, start, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), re.compile(r"[0-9](?:[ -]?[0-9])++"),
            re.compile(r"\+[0-9][ ().0-9-]+[0-9]"))
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9@]|(?<=[(\[])at\b")
_LINE = re.compile(r"^[^\n0-9@]*+[0-9@][^\n]*+", re.M)
_LINE_WITH_AT = re.compile(r"^(?=[^\n]*?(?:[0-9@]|[(\[]at[)\]]))[^\n]+", re.M)
_WRITTEN_AT = re.compile(r"[(\[]at[)\]]")
_WRITTEN_DOT = re.compile(r" ?[(\[]?\.[)\]]? ?")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ()./-]*[0-9]")
_WORD = re.compile(r"\S+")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]", re.S)
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether a digit string carries a right check digit at its end."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _holds(kind: int, text: str) -> bool:
    if kind == 1:
        return _octets(text)
    digits = "".join(_DIGIT.findall(text))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def rule_spans(text: str) -> list[Span]:
    """Spans of the exact rules in order of kind and start; per kind they don't
    overlap, spans of different kinds may. Addresses are built outwards from
    their at sign, so long runs of letters cost no more than short ones."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        for kind, pattern in enumerate(_NUMBERS, 1):
            found += [(kind, *match.span()) for match in pattern.finditer(text) if _holds(kind, match[0])]
    return found


def _place(text: str, at: int) -> str:
    """Kind of character at a place next to a span."""
    if not 0 <= at < len(text):
        return "edge"
    char = text[at]
    return "digit" if char.isdigit() else "letter" if char.isalpha() else "space" if char.isspace() else "mark"


def _features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What the model knows about a whole span: always as many features."""
    span = text[start:end]
    digits = "".join(_DIGIT.findall(span))
    shape = _RUNS.sub(lambda run: "9" if run[0].isdigit() else "a", span)
    check, dotted, at = "none", _WRITTEN_DOT.sub(".", span), _WRITTEN_AT.sub("@", span)
    if 13 <= len(digits) <= 19 and not set(span) - set("0123456789 -."):
        check = "card" if luhn(digits) else "no card"
    elif re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", dotted):
        check = "address" if _octets(dotted) else "no address"
    address = _ADDRESS.match(text, start) if "@" in at and (not start or text[start - 1] not in _LOCAL) else None
    whole = bool(address) and address.end() == end
    return ("span", f"check {check}", f"shape {shape}", f"digits {min(len(digits), 20)} {'@' in at}",
            f"before {_place(text, start - 1)}", f"after {_place(text, end)}",
            f"ends {_place(text, start)} {_place(text, end - 1)} {span[0] == '+'} {check}",
            f"domain {bool(_DOMAIN.search(at))} {at.count('@')}",
            f"form {whole} {9 <= len(digits) <= 15 and bool(_NUMBER.fullmatch(span))} {check}")


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that the model looks at: words with
    a digit or at sign and their neighbours on the line, joined where they meet."""
    lines = _LINE_WITH_AT if "(at)" in text or "[at]" in text else _LINE
    for line in lines.finditer(text):
        words = [word.span() for word in _WORD.finditer(text, *line.span())]
        first = last = None
        for at, span in enumerate(words):
            if _SIGN.search(text, *span):
                if last is not None and at - REACH > last + 1:
                    yield words[first][0], words[last][1]
                    first = None
                first = max(0, at - REACH) if first is None else first
                last = min(len(words) - 1, at + REACH)
        yield words[first][0], words[last][1]


def _segments(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Token borders of a window, and its candidate spans as border numbers; each
    holds a digit or at sign."""
    borders = [start + match.start() for match in _TOKEN.finditer(text[start:end])] + [end]
    inner = [not text[at].isspace() for at in borders[:-1]]
    after = [0] * len(borders)  # the first border by which a span from here holds a sign
    after[-1] = len(borders)
    for i in range(len(inner) - 1, -1, -1):
        after[i] = i + 1 if _SIGN.search(text, borders[i], borders[i + 1]) else after[i + 1]
    spans = [(i, j) for i in range(len(inner)) if inner[i]
             for j in range(after[i], min(i + MAX_TOKENS, len(inner)) + 1) if inner[j - 1]]
    return borders, spans


class SpanModel:
    """Weights per span feature and kind, and the search for the best spans."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self._none = np.zeros(len(KINDS))

    def spans(self, text: str) -> list[Span]:
        """The likeliest spans of a text that beat plain text by the margin."""
        found: list[Span] = []
        if not self.weights:
            return found
        for window in windows(text):
            borders, spans = _segments(text, *window)
            best, choice = [0.0] * len(borders), [None] * len(borders)
            ending: dict[int, list[int]] = {}
            for i, j in spans:
                ending.setdefault(j, []).append(i)
            for j in range(1, len(borders)):
                best[j] = best[j - 1]
                for i in ending.get(j, ()):
                    score = sum((self.weights.get(name, self._none) for name in _features(text, borders[i], borders[j])),
                                start=self._none)
                    kind = int(score.argmax())
                    if best[i] + score[kind] - MARGIN > best[j]:
                        best[j], choice[j] = best[i] + score[kind] - MARGIN, (i, kind)
            j = len(borders) - 1
            while j:
                if choice[j]:
                    i, kind = choice[j]
                    found.append((kind, borders[i], borders[j]))
                    j = i
                else:
                    j -= 1
        return found


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Rule spans, and those together with the model's spans that touch none of them."""
    base = rule_spans(text)
    added = [(kind, start, end) for kind, start, end in model.spans(text)
             if all(end <= a or b <= start for _, a, b in base)]
    return base, sorted(base + added)


def _altered(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """Copies of a window with one span in another notation, or made invalid."""
    if len(spans) != 1:
        return
    kind, start, end = spans[0]
    span, before, after = text[start:end], text[:start], text[end:]
    right, wrong = [], []
    if kind == 0:
        right = [span.replace("@", sign) for sign in (" @ ", "(at)", " (at) ", "[at]", " [at] ")]
        right += [_DIGIT.sub("x", copy) for copy in (span, *right)]  # most names have no digit
    elif kind == 1:
        wrong = ["9" + span.zfill(3) if span.index(".") > 2 else "999" + span[span.index("."):]]
        right = [span.replace(".", dot) for dot in (" . ", "[.]", "(.)")]
    elif kind == 2:
        digits = "".join(_DIGIT.findall(span))
        other = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        right, wrong = ([mark.join(number[i:i + 4] for i in range(0, len(number), 4)) for mark in ("", " ", "-", ".", " - ")]
                        for number in (digits, other))
    else:
        national = re.sub(r"^\+[0-9]+[ -]?", "", span)
        trunk = "0" + re.sub(r"[()]", "", national)
        right = [national, trunk, span.replace("+", "00")]
        for number in (span, national, trunk):
            groups = re.findall(r"[+0-9]+", number)
            right += [mark.join(groups) for mark in (" ", "-", ".", "/")]
            right += [re.sub(r"(?<=[0-9])[ -](?=[0-9]+$)", mark, number) for mark in (" / ", " - ")]
    for copies, valid in ((right, True), (wrong, False)):
        for changed in dict.fromkeys(copies):
            if changed != span and len(changed) > 6:
                yield before + changed + after, [(kind, start, start + len(changed))] if valid else []


def made_up_windows(count: int = 8) -> list[str]:
    """Invented addresses and numbers of all kinds between words, and numbers that are none: always the same."""
    draw, found = random.Random(1), []

    def digits(size: int) -> str:
        return str(draw.randint(10 ** (size - 1), 10 ** size - 1))

    def name() -> str:
        return "".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(3, 8)))

    for _ in range(count):
        card = digits(15)
        card += next(last for last in "0123456789" if luhn(card + last))
        year, month = draw.randint(1950, 2040), draw.randint(10, 12)
        for part in (f"{name()}.{name()}@{name()}.com", f"{name()}{digits(2)}@{name()}.example.org", card,
                     ".".join(str(draw.randint(1, 255)) for _ in range(4)), f"+{digits(2)} {digits(2)} {digits(7)}",
                     f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", f"+1 {digits(3)}-{digits(3)}-{digits(4)}",
                     f"{year}-{month}-{digits(2)}", f"{month}.{month}.{year}", f"{year} / {year + 1}", f"{year}-{year + 9}",
                     f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{digits(2)}-{digits(4)}", f"{digits(3)}.{digits(2)}",
                     f"{digits(1)}.{digits(1)}.{digits(2)}", f"{digits(1)},{digits(3)},{digits(3)}", f"{name()} @ {name()}", digits(6)):
            found.append(f"{name()} {name()} {part} {name()} {name()}")
    return found


def fit(windows: list[str], steps: int = 60) -> SpanModel:
    """Train on windows (texts around digits or at signs) by the likelihood of
    their rule spans among all ways to cut and name spans."""
    examples = []
    for window in windows:
        text = f" {window} "  # as it stood between others
        spans = rule_spans(text)
        examples += [(text, spans), *_altered(text, spans)]
    numbers: dict[str, int] = {}
    rows, owner, first, last, gold = [], [], [], [], []
    n = 0
    for text, spans in examples:
        borders, candidates = _segments(text, 1, len(text) - 1)
        places = {(borders.index(a), borders.index(b)): kind for kind, a, b in spans if a in borders and b in borders}
        overlap = any(a[2] > b[1] for a, b in zip(sorted(spans, key=lambda s: s[1]), sorted(spans, key=lambda s: s[1])[1:]))
        if len(borders) > 48 or overlap or len(places) < len(spans) or not places.keys() <= set(candidates):
            continue
        for i, j in candidates:
            rows.append([numbers.setdefault(name, len(numbers)) for name in _features(text, borders[i], borders[j])])
            gold.append(places.get((i, j), -1))
            owner.append(n)
            first.append(i)
            last.append(j)
        n += 1
    if not rows or max(gold) < 0:
        return SpanModel({})
    features, owner, first, last, gold = (np.array(x) for x in (rows, owner, first, last, gold))
    size, kinds = int(last.max()) + 1, len(KINDS)
    truth = np.zeros((len(rows), kinds))
    truth[gold >= 0, gold[gold >= 0]] = 1
    by_end = [np.flatnonzero(last == j) for j in range(size)]
    by_start = [np.flatnonzero(first == i) for i in range(size)]
    weights, moment, spread = (np.zeros((len(numbers), kinds)) for _ in range(3))
    for step in range(1, steps + 1):
        score = weights[features].sum(1)
        either = np.logaddexp.reduce(score, axis=1)
        ahead, behind = np.zeros((n, size)), np.zeros((n, size))  # log sums over all cuts up to, and from, a border
        for j in range(1, size):
            ahead[:, j] = ahead[:, j - 1]
            at = by_end[j]
            np.logaddexp.at(ahead[:, j], owner[at], ahead[owner[at], first[at]] + either[at])
        for i in range(size - 2, -1, -1):
            behind[:, i] = behind[:, i + 1]
            at = by_start[i]
            np.logaddexp.at(behind[:, i], owner[at], behind[owner[at], last[at]] + either[at])
        chance = np.exp(score + (ahead[owner, first] + behind[owner, last] - ahead[owner, -1])[:, None])
        slope = np.stack([np.bincount(features.ravel(), np.repeat((truth - chance)[:, kind], features.shape[1]),
                                      len(numbers)) for kind in range(kinds)], axis=1) - 0.1 * weights
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += 0.3 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return SpanModel({name: weights[number] for name, number in numbers.items()})


def training_windows(docs: DataFrame) -> list[str]:
    """Up to SAMPLE_WINDOWS different windows of up to SAMPLE_DOCS documents,
    both picked by a hash, at most half of them with, and half without, a rule's
    span; and made-up ones, so the model never depends on what the sample holds."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text[start:end] for text in (value.as_py() or "" for value in batch.column(0))
                     for start, end in windows(text) if end - start < 200]
            held = [bool(rule_spans(f" {window} ")) for window in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(held, pa.bool_())], ["text", "held"])

    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(find, "text string, held boolean")
    parts = [found.filter(rule).select("text").distinct().orderBy(F.xxhash64("text"), "text").limit(SAMPLE_WINDOWS // 2)
             for rule in ("held", "NOT held")]
    return [row.text for row in parts[0].unionByName(parts[1]).collect()] + made_up_windows()


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, as its kind in brackets."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans per document (doc_id, text): counts and a digest of the rules' spans,
    and all spans as ``kind:start:end`` in code points. A missing text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, listed = [], [], []
            for text in batch.column(1):
                base, every = all_spans(text.as_py() or "", shared.value)
                counts.append([sum(kind == k for kind, _, _ in base) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                listed.append(_listed(every))
            columns = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(columns[:, k]) for k in range(len(KINDS))), pa.array(digests, pa.string()),
                 pa.array(listed, pa.string())], ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + "".join(f"n_{kind} long, " for kind in KINDS) + "base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets;
    a missing text stays missing and all other columns are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else _masked(text, all_spans(text, shared.value)[1])
                     for text in (value.as_py() for value in batch.column(at))]
            yield batch.set_column(at, "text", pa.array(texts, batch.column(at).type))

    return docs.mapInArrow(run, docs.schema)
