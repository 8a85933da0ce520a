import os
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from wirestats.llm import pieces

TEXTS = ["", " ", "  ", "a", " a", "a ", "  a  b ", "▁a▁", "\n", "\t x", "é ﬁ ①", "日本語　テスト", "<s> </s> <0x41>", "🙂🙂 x", "a" * 5000,
         "ab cd\n\n  e", "ﬀ ½", None]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(model, library, text):
    ids = np.frombuffer(model.encode(text), "<u4")
    assert ids.tolist() == library.encode(text)
    assert model.decode(ids) == library.decode(ids.tolist())
    begins, ends = model.encode_with_spans(text)[1:]
    for begin, end, piece in zip(begins, ends, library.encode(text, return_type="proto").pieces):
        # The library gives a character's span to the last of its byte pieces.
        assert end - begin == 1 if library.is_byte(piece.id) else (begin, end) == (piece.begin, piece.end)


def test_ids_spans_and_texts_equal_the_library(path):
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in TEXTS[:-1]:
        check(model, library, text)


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    compiled = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    rules = pieces.CharacterMap(compiled)
    for text in TEXTS[:-1]:
        data, source = rules.apply(text.encode())
        assert len(source) == len(data) + 1 and source[-1] == len(text.encode())
        # A mark in the text can't be told from the marks that the library puts for spaces.
        assert data.tobytes().decode().replace("▁", " ").split() == library.normalize(text).replace("▁", " ").split()


def test_round_trip(spark, path):
    documents = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    model = pieces.load_model(path)
    decoded = pieces.decode(pieces.encode(documents, model), model)
    assert {row.doc_id: row.text for row in decoded.collect()} == {
        k: (text or "").replace("▁", " ") for k, text in enumerate(TEXTS)}
    assert pieces.round_trip_digests(documents, model).where("n_tokens = 2").count() == 2


def test_digests_equal_the_library(spark, path):
    documents = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    spans = {row.doc_id: [*zip(row.begins, row.ends)] for row in pieces.encode(documents, model).collect()}

    def digest(numbers):
        return sha256(np.array(numbers, "<u4").tobytes()).hexdigest()

    for row in pieces.round_trip_digests(documents, model).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(ids))
        assert row.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
        assert row.spans_sha256 == digest(spans[row.doc_id])


def test_words_are_remembered_from_one_task_to_the_next(path):
    model = pieces.load_model(path)
    context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    # Stands in for a table and gives back the function that each task runs.
    table = SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=context), mapInArrow=lambda run, schema: run)
    table.select = lambda *columns: table
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some words"]})
    for job in (pieces.encode, pieces.round_trip_digests):
        model.words.clear()
        assert sum(found.num_rows for found in job(table, model)(iter([batch]))) == 1
        assert set(model.words) == {"some", "words"}
