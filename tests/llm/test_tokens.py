import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import curve_packing, simple8b, token_store
from ledgerlens.llm.bpe import BacktrackingEncoder, encoded_and_decoded
from ledgerlens.llm.token_ids import WordEncoder

DOCS = "doc_id long, text string, ids string, start string"
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = [
    None, "", " ", "I'm DON'T we'll 's", "a<|startoftext|> b <|endoftext|>", "x\x1cy \x85z q", "É é İ ΣΑΣ é ,́ 12 ½ 中文字 한글 😀 </w>",
    "aaaa" * 500, " \n\n  foo  \n", "a  b.!  ", "word, word. (word) *word*", "word, word. (word) *word*",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(1)
    letters = "ab c'sdt\n\t.!éÉ1 "
    mixed = ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(32, 127), 32])) for _ in range(50)) for _ in range(300)]
    return ODD + mixed + ["".join(rng.choices(letters, k=60)) for _ in range(200)]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("encoder", [WordEncoder, BacktrackingEncoder])
def test_ids_equal_the_library(name, encoder):
    library, texts = Tokenizer.from_file(path(name)), odd_texts()
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    own = encoder(path(name), remembered=100)
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts)] == expected
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts[:50])] == expected[:50]  # with words forgotten and met again
    if encoder is BacktrackingEncoder:
        decoded = [own.model.decode(np.array(i, np.int64)).decode() for i in expected]
        assert decoded == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_encoding_keeps_odd_rows(spark):
    rows = [(i % 9 or None, t, "x", None) for i, t in enumerate(ODD)]
    found = encoded_and_decoded(spark.createDataFrame(rows, DOCS), path(FILES[1])).collect()
    assert sorted(r.decoded.decode() for r in found) == sorted(t or "" for t in ODD)
    assert encoded_and_decoded(spark.createDataFrame([], DOCS), path(FILES[1])).count() == 0


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for size in [0, 1, 2, 59, 60, 61, 500]:
        for shift in [0, 3, 4, 34, 48, 60, 63, None]:
            values = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            values >>= rng.integers(0, 64, size, dtype=np.uint64) if shift is None else np.uint64(shift)
            assert (simple8b.unpack(simple8b.pack(values)) == values).all()
    assert len(simple8b.pack(np.ones(600, int))) == 10


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(1000 - i, t, None, "x") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    token_store.write_tokens(docs, path(FILES[0]), str(tmp_path / "store"), end_id=2, block_ids=500)
    library, at = Tokenizer.from_file(path(FILES[0])), 0
    found = token_store.stored_documents(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    for row, (_, text, *_) in zip(found, sorted(rows)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (at, len(ids) // 4, zlib.crc32(ids), ids)
        at += row.n_tokens
    token_store.write_tokens(spark.createDataFrame([], DOCS), path(FILES[0]), str(tmp_path / "none"))
    assert token_store.stored_documents(spark, str(tmp_path / "none")).count() == 0


def test_hilbert_keys_walk_through_neighbouring_cells():
    for dimensions, bits in [(2, 4), (3, 3), (4, 2)]:
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = curve_packing.hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_places_every_id_once_without_padding(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(odd_texts())]
    found = curve_packing.packed_sequences(spark.createDataFrame(rows, DOCS), path(FILES[1]), 64, 0).collect()
    library = Tokenizer.from_file(path(FILES[1]))
    for doc_id, text, *_ in rows:
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for piece in sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start):
            part = np.array(ids[at : at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert curve_packing.packed_sequences(spark.createDataFrame([], DOCS), path(FILES[1])).count() == 0
