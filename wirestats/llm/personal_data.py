"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Fixed rules find well-formed cases.  A character tagger learns from the spans
that these rules label in a sample of texts, and adds spans of the same kinds
that the rules are too strict for.  It reads overlapping windows; of spans that
overlap, the surest in the whole text stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.llm.tagger import WINDOW, Tagger, classes
from wirestats.llm.texts import in_slices

KINDS = ("email", "ip", "card", "phone")
#: The tagger learns from this many texts that hold a digit or an @.
SAMPLE_TEXTS = 800
#: And from this many windows of each at most, so that no long text outweighs the others.
TEXT_WINDOWS = 64
#: Windows with spans that training makes, and those without that it takes at most.
VARIANTS = 6_000
#: The least probability, on average over its characters, of a span that the tagger adds.
SURE = 0.6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, which keeps long runs linear.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
Span = tuple[int, int, int]


def rule_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of well-formed cases in code points, by start and
    then kind.  Each kind is searched on its own from left to right; a match
    that fails its check is left out."""
    found: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, 0, last))
    found += [(m.start(), 1, m.end()) for m in _ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"] if len(text) < 40 else []
    doubled = [2 * d - 9 if d > 4 else 2 * d for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def learn(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS, text_windows: int = TEXT_WINDOWS) -> Tagger | None:
    """A tagger trained on ``sample_texts`` texts, the first by a hash of doc_id
    of those with a digit or @, labelled by the rules; None without such texts.
    Of a text with more than ``text_windows`` windows that hold or adjoin a digit
    or @, so many are used, spread evenly from its beginning to its end."""
    rows = (documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("doc_id").alias("order"))
            .orderBy("order", "doc_id").limit(sample_texts).collect())
    texts = documents.where(F.col("doc_id").isin([row.doc_id for row in rows])).select("doc_id", "text").orderBy("doc_id")
    random = np.random.default_rng(5)
    inputs, labels, spans = [], [], []
    for row in texts.toLocalIterator():
        starts = _windows(row.text)
        starts = starts[np.linspace(0, len(starts) - 1, min(len(starts), text_windows)).astype(np.int64)]
        tags = np.zeros(len(row.text) + WINDOW, np.int64)
        for start, kind, end in rule_spans(row.text):
            tags[start:end] = 2 * kind + 2
            tags[start] = 2 * kind + 1
            spans.append((kind, row.text[max(0, start - WINDOW):start], row.text[start:end], row.text[end:end + WINDOW]))
        for start in starts:
            window = tags[start:start + WINDOW].copy()
            if window[0] and window[0] % 2 == 0:  # a span cut by the window begins there
                window[0] -= 1
            labels.append(window)
        inputs.append(_cut(row.text, starts))
    if not labels:
        return None
    inputs, labels = np.concatenate(inputs), np.stack(labels)
    tagger = Tagger(len(KINDS))
    if spans:
        # As many windows with spans as without; of each kind equally many, most in other forms than the rules know.
        plain = np.flatnonzero(~labels.any(axis=1))
        plain = random.choice(plain, min(len(plain), VARIANTS)) if len(plain) else plain
        kinds = [[span for span in spans if span[0] == kind] for kind in range(len(KINDS))]
        kinds = [own for own in kinds if own]
        made = [_variant(*own[random.integers(len(own))], random) for own in kinds for _ in range(VARIANTS // len(kinds))]
        inputs = np.concatenate([inputs[plain], np.stack([window for window, _ in made])])
        labels = np.concatenate([labels[plain], np.stack([tags for _, tags in made])])
    tagger.fit(inputs, labels)
    return tagger


def _variant(kind: int, before: str, span: str, after: str, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A window with the span somewhere in it, in most cases written in another way, and its tags."""
    written = altered(kind, span, random) if random.random() < 0.6 else span
    begin = int(random.integers(0, max(1, WINDOW - len(written))))
    before = before[len(before) - begin:] if begin <= len(before) else before
    text = (before + written + after)[:WINDOW]
    tags = np.zeros(WINDOW, np.int64)
    tags[len(before):len(before) + len(written)] = 2 * kind + 2
    tags[len(before)] = 2 * kind + 1
    return np.pad(classes(text), (0, WINDOW - len(text))), tags


def altered(kind: int, span: str, random: np.random.Generator) -> str:
    """The span as people also write it: with spaces around @ and dots, with other
    marks between groups of digits, or without the plus sign of a phone number."""
    def one_of(*choices: str) -> str:
        return choices[random.integers(len(choices))]

    if KINDS[kind] == "email":
        return span.replace("@", one_of("@", "@", " @ ", "@ ", " @")).replace(".", one_of(".", ".", ".", " . "))
    if KINDS[kind] == "ip":
        return span.replace(".", one_of(".", ".", ". ", " . ", ",", "-"))
    digits = re.sub("[^0-9]", "", span)
    mark = one_of(" ", "-", ".", "/", "")
    if KINDS[kind] == "card":
        return mark.join(digits[k:k + 4] for k in range(0, len(digits), 4))
    if random.random() < 0.3:
        return span
    cuts = [0, *sorted(random.choice(np.arange(2, len(digits) - 2), 2, replace=False)), len(digits)]
    first, *others = (digits[a:b] for a, b in zip(cuts, cuts[1:]))
    return one_of("+", "", "00", "0") + one_of(first, f"({first})") + mark + one_of(mark, " ", "-").join(others)


def find(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` of every document.

    The counts and ``base_sha256`` are of the spans that the rules find, as
    ``kind:start:end`` joined by commas; ``spans`` has the tagger's as well.  A
    null text is empty.  Extra columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [text if text and _HINT.search(text) else "" for text in batch.column(1).to_pylist()]
            base = [rule_spans(text) for text in texts]
            added = added_spans(texts, shared.value) if shared.value else [[] for _ in texts]
            counts = [[sum(kind == k for _, kind, _ in spans) for spans in base] for k in range(len(KINDS))]
            digests = [sha256(_written(spans).encode()).hexdigest() for spans in base]
            every = [_written(sorted(own + [x for x in more if not any(_meet(x, y) for y in own)])) for own, more in zip(base, added)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(row, pa.int64()) for row in counts), pa.array(digests, pa.string()), pa.array(every, pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {', '.join(f'n_{kind} long' for kind in KINDS)}, base_sha256 string, spans string")


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans of each text: of those that overlap, in one window or
    several, the surest stays.  A span holds a digit or @ and is no part of a
    longer word.  One that the end of a window cuts goes on in the next window."""
    starts = [_windows(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in starts])
    origin = np.concatenate([np.empty(0, np.int64), *starts]).astype(np.int64)
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    cut = None, 0, False, 0.0, 0  # the last span that reached the end of its window
    for first in range(0, len(owner), 2048):
        block = slice(first, first + 2048)
        inputs = np.concatenate([_cut(texts[text], origin[block][owner[block] == text]) for text in np.unique(owner[block])])
        tags, chances = tagger.decode(inputs)
        sums = np.cumsum(np.pad(chances, ((0, 0), (1, 0))), axis=1)
        row, begin = np.nonzero(tags % 2)
        for at, left in zip(row.tolist(), begin.tolist()):
            rest = tags[at, left + 1:] != tags[at, left] + 1
            right = left + 1 + int(rest.argmax() if rest.any() else len(rest))
            text, shift = int(owner[first + at]), int(origin[first + at])
            kind, begins, ends = int(tags[at, left]) // 2, shift + left, min(shift + right, len(texts[text]))
            total, size, whole = sums[at, right] - sums[at, left], right - left, left > 0 or shift == 0
            before, earlier, begun, chance, length = cut
            if not whole and before == (text, shift - WINDOW // 2, kind) and earlier < ends and shift + WINDOW // 2 <= ends:
                begins, whole, total, size = earlier, begun, total + chance, size + length
            if right == WINDOW and shift + WINDOW < len(texts[text]):
                cut = (text, shift, kind), begins, whole, total, size
                continue
            sure, span = total / size, (begins, kind, ends)
            around = texts[text][max(0, span[0] - 1):span[0]] + texts[text][span[2]:span[2] + 1]
            alone = not any(map(str.isalnum, around))
            if sure >= SURE and whole and alone and _HINT.search(texts[text], span[0], span[2]):
                found[text].append((-sure, span))
    return [_surest(spans) for spans in found]


def added_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans that have the parts their kind needs, however they are written."""
    return [[span for span in spans if _plausible(span[1], text[span[0]:span[2]])]
            for text, spans in zip(texts, tagged_spans(texts, tagger))]


def _plausible(kind: int, span: str) -> bool:
    numbers = re.findall("[0-9]+", span)
    if KINDS[kind] == "email":
        return span.count("@") == 1 and "." in span[span.index("@"):]
    if KINDS[kind] == "ip":
        return len(numbers) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in numbers)
    return _is_card("".join(numbers)) if KINDS[kind] == "card" else 10 <= len("".join(numbers)) <= 15


def _surest(spans: list[tuple[float, Span]]) -> list[Span]:
    kept: list[Span] = []
    for _, span in sorted(spans):
        if not any(_meet(span, other) for other in kept):
            kept.append(span)
    return kept


def _meet(one: Span, other: Span) -> bool:
    return one[0] < other[2] and other[0] < one[2]


def _windows(text: str) -> np.ndarray:
    """Starts of the windows that hold a digit or an @; they overlap by half."""
    hints = np.isin(classes(text), _HINTS)
    half = np.unique(np.flatnonzero(hints) // (WINDOW // 2))
    return np.unique(np.concatenate([half, np.maximum(half - 1, 0)])) * (WINDOW // 2)


_HINTS = np.unique(classes("0@"))


def _cut(text: str, starts: np.ndarray) -> np.ndarray:
    padded = np.pad(classes(text), (0, WINDOW))
    return padded[np.asarray(starts, np.int64)[:, None] + np.arange(WINDOW)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
