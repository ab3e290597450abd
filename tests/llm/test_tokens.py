import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from harrow.llm import piece_codec, token_records
from tests.llm.rows import frame, made_up_texts

PARTS = [" ", "  ", "\n", "a", "B", "é", " ", "　", "\x1c", "1", "'s", "!", "\t", "日", "😀", "ab", "the", "==", "\r", "▁", "aa", "<|endoftext|>"]


def odd_texts(n=4000):
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)] + ["a" * 35, " " * 50, "=" * 100]


@pytest.fixture(scope="module")
def byte_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_units_encode_like_whole_texts(byte_model):
    tokenizer = Tokenizer.from_file(byte_model)
    with open(byte_model, encoding="utf-8") as file:
        encoder = token_records.Encoder(file.read())
    texts = odd_texts()
    for text, ids in zip(texts, encoder(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_records_round_trip(spark, scratch, byte_model):
    tokenizer, rows, start, expected = Tokenizer.from_file(byte_model), made_up_texts(), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    files = token_records.write_records(frame(spark, rows), byte_model, scratch, 2, file_bytes=20_000)
    assert len(files) > 2
    assert sorted(map(tuple, token_records.read_records(spark, files).collect())) == expected
    for file in files:
        index = token_records.read_index(file)[::-3]
        for entry, ids in zip(index, token_records.read_single(file, index)):
            assert ids.tolist() == expected[entry["doc_id"]][4]
    with open(files[0].path, "r+b") as file:
        file.seek(20)
        file.write(b"\xff\xfe\xfd")
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(spark, files).collect()
    assert token_records.read_records(spark, token_records.write_records(frame(spark, rows).limit(0), byte_model, scratch, 2)).count() == 0


def test_pieces_are_those_of_the_library(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    encoder, texts, found = piece_codec.Encoder(piece_codec.load_pieces(piece_model)), odd_texts(), []
    for ids, at in encoder(pa.array(texts)):
        found += [ids[a:b].tolist() for a, b in zip(at, at[1:])]
    for text, ids, own in zip(texts, library.encode(texts), found):
        assert own == ids, text


def test_decoding_gives_the_text_back(spark, piece_model):
    model, rows = piece_codec.load_pieces(piece_model), made_up_texts()
    decoded = piece_codec.decode(piece_codec.encode(frame(spark, rows), model), model)
    assert {r.doc_id: r.decoded for r in decoded.collect()} == {d: t or "" for d, t in rows}


def test_common_words_survive_a_full_index(byte_model):
    tokenizer = Tokenizer.from_file(byte_model)
    with open(byte_model, encoding="utf-8") as file:
        encoder = token_records.Encoder(file.read())
    encoder.index.limit = 300
    learned = []
    learn = encoder.index.learn
    encoder.index.learn = lambda units, fresh: (learned.extend(units), learn(units, fresh))
    for k in range(40):
        text = " the cat sat on" + "".join(f" rare{k}x{j}" for j in range(20))
        (ids,) = encoder(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert learned.count(b" cat") == 1 and len(encoder.index.keys) < 340


def test_checked_encoding_replaces_its_columns(spark, piece_model):
    rows = made_up_texts()
    docs = frame(spark, rows).withColumnRenamed("score", "exact")
    found = piece_codec.encode(docs, piece_codec.load_pieces(piece_model), check=True)
    assert found.columns == ["doc_id", "text", "lang", "n_words", "bundle", "piece_ids", "exact"]
    assert all(r.exact for r in found.collect())
