"""Language identification by cross-parsing.

A suffix automaton of labelled text is built for each language.  A new text is
cut greedily into the longest phrases that occur in that labelled text; the
language that needs the fewest phrases, each weighted by the bits it takes to
point into the labelled text, explains the text best.

The automata are small dense tables, so that numpy parses thousands of blocks
of text in step, in every language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestats.llm.texts import in_slices, slices, text_bytes

#: Bytes of labelled text learned per language, and the texts they may come from.
SAMPLE_BYTES = 32_768
SAMPLE_TEXTS = 64
#: A text is parsed in blocks of this many symbols; each block starts a new
#: phrase, which adds at most one phrase per block to every language alike.
BLOCK = 1024
SLICE_BYTES = 8 << 20
UNDETERMINED = "und"


def learn(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, sample_texts: int = SAMPLE_TEXTS) -> list[Language]:
    """Automata of a bounded sample of ``labelled`` (doc_id, text, lang).

    Of each language the ``sample_texts`` texts that come first by a hash of
    doc_id are read, up to ``sample_bytes`` bytes in all.  Rows without text or
    lang are left out; without any row the result is empty.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_texts).collect())
    ids = sorted({row.doc_id for row in chosen})
    texts: dict[str, list[tuple[int, str]]] = {}
    for row in (usable.where(F.col("doc_id").isin(ids))
                .select("doc_id", "lang", F.substring("text", 1, sample_bytes).alias("text")).collect() if ids else []):
        texts.setdefault(row.lang, []).append((row.doc_id, row.text))
    return [Language.of(name, " ".join(text for _, text in sorted(found)), sample_bytes)
            for name, found in sorted(texts.items())]


def identify(texts: DataFrame, languages: list[Language]) -> DataFrame:
    """``doc_id, lang_pred, score, bits`` of every row of ``texts`` (doc_id, text).

    ``bits`` is the best language's cost per symbol.  ``score`` is how much
    smaller it is than the runner-up's, from 0 (a tie, which goes to the name
    first in order) to 1 (only one language is known).  A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language was
    learned.  Extra columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, max_bytes=SLICE_BYTES):
            text = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score, bits = _classify(*text_bytes(pc.utf8_lower(text)), shared.value)
            known = lettered & (best >= 0)
            names = [*(language.name for language in shared.value), UNDETERMINED]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.array(names, dtype=object)[np.where(known, best, -1)], pa.string()),
                pa.array(np.where(known, score, 0.0)), pa.array(np.where(known, bits, 0.0))],
                names=["doc_id", "lang_pred", "score", "bits"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, bits double")


@dataclass
class Language:
    """One language's automaton as a dense table.

    ``codes`` maps a byte to a symbol: 0 for bytes that the sample lacks, 1 for
    a run of anything but letters.  ``steps[state + symbol]`` is twice the next
    state, plus 1 where a phrase ended and the symbol began a new one; states
    are row offsets.
    """

    name: str
    codes: np.ndarray
    steps: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, name: str, text: str, max_bytes: int) -> Language:
        data, _ = _letters(*text_bytes(pa.array([text.lower()])))
        data = data[:max_bytes]
        present = np.unique(data)
        codes = np.zeros(256, np.uint8)
        codes[present] = np.arange(1, len(present) + 1)
        width = len(present) + 1
        links = _suffix_automaton(codes[data].tolist(), width)
        fresh = np.where(links[0] > 0, links[0], 0) * width * 2 + 1
        steps = np.where(links > 0, links * width * 2, fresh[None, :])
        return cls(name, codes, steps.astype(np.int32).ravel(), math.log2(max(2, len(data))))

    def phrases(self, symbols: np.ndarray, begins: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Phrases of each block; ``alive[t]`` blocks, the first ones, have a symbol ``t``."""
        coded = self.codes[symbols]
        state = np.zeros(len(begins), np.int64)
        count = np.ones(len(begins), np.int64)
        for step, blocks in enumerate(alive):
            found = self.steps[state[:blocks] + coded[begins[:blocks] + step]]
            count[:blocks] += found & 1
            state[:blocks] = found >> 1
        return count


def _classify(data: np.ndarray, starts: np.ndarray, languages: list[Language]) -> tuple[np.ndarray, ...]:
    """Index of the best language (-1 if none), score and bits per symbol of each text."""
    texts = len(starts) - 1
    best, score, bits = np.full(texts, -1), np.zeros(texts), np.zeros(texts)
    if not languages:
        return best, score, bits
    for first, last in slices(starts, SLICE_BYTES):
        symbols, at = _letters(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        sizes = np.diff(at)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begins = at[owner] + nth * BLOCK
        length = np.minimum(BLOCK, at[owner + 1] - begins)
        order = np.argsort(-length, kind="stable")
        begins, owner, length = begins[order], owner[order], length[order]
        alive = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
        cost = np.stack([language.phrase_bits * np.bincount(
            owner, language.phrases(symbols, begins, alive), minlength=len(sizes)) for language in languages])
        ranked = np.sort(cost, axis=0)
        best[first:last] = cost.argmin(axis=0)
        bits[first:last] = ranked[0] / np.maximum(1, sizes)
        score[first:last] = 1 - ranked[0] / np.maximum(1, ranked[1]) if len(languages) > 1 else 1.0
    return best, score, bits


def _letters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of bytes that are no letters as one space."""
    if not len(data):
        return data, starts
    letter = np.zeros(256, bool)
    letter[ord("a"):ord("z") + 1] = True
    letter[128:] = True
    solid = letter[data]
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    keep[starts[:-1][starts[:-1] < len(data)]] = True
    moved = np.concatenate([[0], np.cumsum(keep)])[starts]
    return np.where(solid, data, ord(" ")).astype(np.uint8)[keep], moved


def _suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: state by symbol, 0 where there is none.

    No transition leads back to state 0, the empty string.
    """
    steps, link, length, last = [[0] * width], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append([0] * width)
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and not steps[at][symbol]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(steps[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at][symbol] == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return np.array(steps, dtype=np.int64)
