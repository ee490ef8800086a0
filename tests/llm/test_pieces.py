"""SentencePiece ids against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
import struct

from partgraph.llm.pieces import PieceEncoder, encode_pieces, piece_digests, piece_encoded_documents, read_model
from partgraph.sources.tables import read_table

PARTS = ["a", "th", "the", " ", "  ", "▁", "\n", "\t", "é", "é", "中", "😀", "\x00", "\xa0", "<0x0A>", "<s>", "ing", "    ", "1", "00", ".", "”", "».", "²", "_", "�"]


def test_random_texts_have_the_ids_of_the_library():
    encoder, chosen = PieceEncoder(read_model()), random.Random(5)
    for _ in range(5000):
        text = "".join(chosen.choices(PARTS, k=chosen.randint(0, 25)))
        ids = encoder.library.encode(text, add_bos=True, add_eos=True)
        assert encoder.encode(text).tolist() == ids, text
        assert encoder.decode(encoder.encode(text)) == encoder.library.decode(ids), text


def test_whole_documents_agree_with_the_library(spark, data_root):
    table = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    compared = encode_pieces(table, compare=True)
    assert compared.count() == table.count() > 0
    assert compared.filter("NOT agrees").count() == 0


def test_odd_texts_and_digests(spark, documents):
    texts = [None, "", " ", "same", "same", " " * 5000 + "a" * 50_000]
    library = PieceEncoder(read_model()).library
    want = []
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed, decoded = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        want.append((number, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
    assert sorted(map(tuple, piece_digests(encode_pieces(documents(texts))).collect())) == want
    assert encode_pieces(documents(["a"]).limit(0)).count() == 0


def test_encoded_documents_are_compared_with_the_library(spark, data_root):
    encoded = piece_encoded_documents(spark, os.path.join(data_root, "sf0.001"))
    assert encoded.count() == encoded.filter("agrees").count() > 0
