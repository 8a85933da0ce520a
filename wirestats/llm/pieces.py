"""SentencePiece encoding that knows where each piece lies in the source text.

Text is normalised by the model's compiled character map: at each position the
longest source string that the map knows is replaced, and the source offset of
every normalised byte is recorded, which projects each piece back to the bytes
it came from.  No piece holds a word boundary inside, so words are encoded
independently; each distinct word is merged by the sentencepiece library once
and looked up afterwards.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from wirestats.llm.texts import in_slices

MARK = "▁"
#: Distinct words whose pieces each Python worker remembers, from one task to the next.
REMEMBERED_WORDS = 300_000


def load_model(path: str) -> PieceModel:
    """The model file at ``path``, read once here and sent to the executors."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, ids, begins, ends``: the ids of each text without begin and end
    ids, and the UTF-8 byte span of the source text that each piece covers.

    A null or empty text has no ids.  A mark that the model puts before the
    text covers no bytes.  Pieces of one source character that is written as
    several bytes or pieces may share its span.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [shared.value.encode_with_spans(text or "") for text in batch.column(1).to_pylist()]
            starts = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.ListArray.from_arrays(starts, pa.array(np.concatenate(part), pa.int32())) for part in zip(*found))],
                names=["doc_id", "ids", "begins", "ends"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, text`` of rows with ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(ids or [], np.uint32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, spans_sha256`` of every text
    encoded with begin and end ids and decoded again: digests of the ids as
    little-endian 32-bit integers, of the decoded text, and of the source bytes
    of each piece, its begin and then its end as such integers.  Begin and end
    ids have no span.  A null text is empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts, ids_digests, text_digests, span_digests = [], [], [], []
            for text in batch.column(1).to_pylist():
                pieces, begins, ends = shared.value.encode_with_spans(text or "")
                ids = shared.value.begin + pieces.astype("<u4").tobytes() + shared.value.end
                counts.append(len(ids) // 4)
                ids_digests.append(sha256(ids).hexdigest())
                text_digests.append(sha256(shared.value.decode(np.frombuffer(ids, "<u4")).encode()).hexdigest())
                span_digests.append(sha256(np.column_stack([begins, ends]).astype("<u4").tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 *(pa.array(digests, pa.string()) for digests in (ids_digests, text_digests, span_digests))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")


class PieceModel:
    """A SentencePiece model; it is sent to executors as the bytes of its file."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        rules = proto.normalizer_spec
        self.character_map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trims = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        pieces = [piece.piece for piece in proto.pieces]
        self.by_word = not proto.trainer_spec.treat_whitespace_as_suffix and not any(
            MARK in piece.lstrip(MARK) for piece in pieces)
        # The words come here normalised, so this processor must only merge.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.surface = [
            b"" if piece.type == kinds.CONTROL else bytes([int(piece.piece[3:5], 16)]) if piece.type == kinds.BYTE
            else " ⁇ ".encode() if piece.type == kinds.UNKNOWN else piece.piece.replace(MARK, " ").encode()
            for piece in proto.pieces]
        self.length = np.array([1 if piece.type == kinds.BYTE else len(piece.piece.encode()) for piece in proto.pieces])
        self.unknown = self.library.unk_id()
        self.begin, self.end = (np.array([k], "<u4").tobytes() for k in (self.library.bos_id(), self.library.eos_id()))
        self.words: dict[str, bytes] = {}

    def __reduce__(self):
        return PieceModel, (self.serialized,)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        plain = not self.character_map.rules and not self.trims and self.prefix and self.by_word
        if plain and text and MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return self._merge(text.split(" "))
        return self._merge_normalised(self.normalise(text)[0])

    def encode_with_spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the source byte span of each."""
        normalised, source = self.normalise(text)
        ids = np.frombuffer(self.encode(text), "<u4")
        length = self.length[ids]
        if (ids == self.unknown).any():
            length = np.array([len(piece.encode()) for piece in self.merger.encode(normalised, out_type=str)])
        ends = np.cumsum(length)
        return tuple(part.astype(np.int32) for part in (ids, source[ends - length], source[ends]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; begin and end ids are empty."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        try:
            text = data.decode()
        except UnicodeDecodeError:  # bytes that no text gives
            return self.library.decode(ids.tolist())
        if self.trims:
            return text.lstrip(" ")
        return text[1:] if self.prefix and text[:1] == " " else text

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the merges see it, and the source offset of each of its
        bytes and of its end."""
        data, source = self.character_map.apply(text.encode())
        if self.trims:  # of each run of spaces one stays, at the ends none
            space = data == 32
            keep = np.flatnonzero(~space | ~np.concatenate([[True], space[:-1]]))
            keep = keep[:-1] if len(keep) and space[keep[-1]] else keep
            source = np.append(source[keep], source[keep[-1] + 1] if len(keep) else 0)
            data = data[keep]
        if not len(data):
            return "", np.zeros(1, np.int64)
        if self.prefix:
            data, source = np.append(np.uint8(32), data), np.append(source[0], source)
        # A space becomes a mark of three bytes.
        times = np.where(data == 32, len(MARK.encode()), 1)
        return data.tobytes().decode().replace(" ", MARK), np.append(np.repeat(source[:-1], times), source[-1])

    def _merge_normalised(self, text: str) -> bytes:
        """Ids of normalised text, merged word by word where the pieces allow it."""
        if not text:
            return b""
        if not self.by_word:
            return np.array(self.merger.encode(text), "<u4").tobytes()
        words = _WORDS.findall(text)
        # Words are remembered without their mark; others are rare.
        return b"".join(self._merge([word[1:]]) if word[0] == MARK and word[1:2] != MARK
                        else np.array(self.merger.encode(word), "<u4").tobytes() for word in words)

    def _merge(self, words: list[str]) -> bytes:
        """Ids of words that each follow one mark."""
        found = list(map(self.words.get, words))
        if None in found:
            places = [place for place, ids in enumerate(found) if ids is None]
            new = list({words[place] for place in places})
            merged = {word: struct.pack(f"<{len(ids)}I", *ids)
                      for word, ids in zip(new, self.merger.encode([MARK + word for word in new], num_threads=1))}
            if len(self.words) < REMEMBERED_WORDS:
                self.words.update(merged)
            for place in places:
                found[place] = merged[words[place]]
        return b"".join(found)


_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class CharacterMap:
    """Replacement rules, read from the double-array trie of a model file.

    The file holds the trie's size in bytes, its 32-bit units, and the
    replacements, each ended by a zero byte.  A unit has the label in its low
    byte, bit 8 set if a key ends there, and the offset to its children above.
    """

    def __init__(self, compiled: bytes):
        self.rules: dict[str, bytes] = {}
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self._collect(np.frombuffer(compiled[4:4 + size], "<u4").tolist(), compiled[4 + size:])
        self.longest = max(map(len, self.rules), default=0)
        plain = "".join(re.escape(chr(k)) for k in range(128) if chr(k) not in self.rules)
        # Runs that no rule touches: a rule of several characters goes on beyond ASCII.
        self.untouched = re.compile(f"[{plain}]+(?![^\\x00-\\x7f])") if all(
            len(key) == 1 or not key[1].isascii() for key in self.rules) else None

    def _collect(self, units: list[int], replacements: bytes) -> None:
        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        waiting = [(children(units[0]), b"")]
        while waiting:
            base, key = waiting.pop()
            for label in range(1, 256):
                at = base ^ label
                if at < len(units) and units[at] & 0x800000FF == label:
                    below = at ^ children(units[at])
                    if units[at] >> 8 & 1:
                        start = units[below] & 0x7FFFFFFF
                        self.rules[(key + bytes([label])).decode()] = replacements[start:replacements.index(b"\0", start)]
                    waiting.append((below, key + bytes([label])))

    def apply(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The replaced bytes, and the source offset of each and of the end."""
        if not self.rules:
            return np.frombuffer(data, np.uint8), np.arange(len(data) + 1)
        text, parts, sources, at, offset = data.decode(), [], [], 0, 0
        while at < len(text):
            if self.untouched and (run := self.untouched.match(text, at)):
                part = run[0].encode()
                parts.append(part)
                sources.append(np.arange(offset, offset + len(part)))
                at, offset = run.end(), offset + len(part)
                continue
            size = next((k for k in range(min(self.longest, len(text) - at), 0, -1) if text[at:at + k] in self.rules), 0)
            taken = text[at:at + max(1, size)]
            part = self.rules[taken] if size else taken.encode()
            parts.append(part)
            sources.append(np.full(len(part), offset))
            at, offset = at + len(taken), offset + len(taken.encode())
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([*sources, [offset]]).astype(np.int64)
