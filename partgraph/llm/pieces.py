"""SentencePiece encoding and decoding of documents with a public model.

A text begins as a linked list of characters, white space written as ``▁``. An
agenda holds every neighbouring pair that forms a piece of the vocabulary, the
best score first and the leftmost of equal ones. The first pair is merged and
its new neighbours join the agenda; entries whose pair has changed since are
skipped. Characters without a piece are spelled in bytes. Decoding joins the
pieces again.

No piece reaches across the end of a word, so words are encoded one by one and
remembered. On request, the sentencepiece library encodes each Arrow batch too,
and ``agrees`` tells whether it found the same ids.

Models must be of the merge type with byte fallback, leave characters as they
are and put one space before a text; other models are refused. Workers get the
model from the driver, so the file need not exist on them.

Defined results: null and empty texts have the begin and end ids alone and
decode to an empty string; names of control pieces written out in a text are
ordinary text; repeated rows are encoded alike; columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.bpe import Remembered
from partgraph.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# No piece mixes these marks with other characters or has ▁ behind either, so both end a word.
MARKS = r"\x00-/:-@\[-`{-\x7f«»¹²³‐-‧"
WORDS = re.compile(f"{SPACE}*[^{SPACE}{MARKS}]+|{SPACE}*[{MARKS}]+|{SPACE}+")
ROWS_AT_ONCE = 256


def read_model(path: str | None = None) -> bytes:
    """The content of a model file; by default that in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts with the vocabulary of a sentencepiece model."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        special = [n for n in numbers if library.is_control(n) or library.is_unknown(n) or library.is_byte(n)]
        in_bytes = [n for n in special if library.is_byte(n)]
        ordinary = {library.id_to_piece(n): n for n in set(numbers).difference(special)}
        if (
            len(in_bytes) != 256 or any(map(library.is_unused, numbers)) or any(len(WORDS.findall(piece)) > 1 for piece in ordinary)
            or library.normalize(" ﬁ  x ") != "▁▁ﬁ▁▁x▁"
        ):
            raise ValueError("the model has a layout that this encoder doesn't know")
        self.ids, self.bytes = ordinary, {int(library.id_to_piece(n)[3:5], 16): n for n in in_bytes}
        # What the agenda sorts by: the best score comes first.
        self.order = {piece: -library.get_score(n) for piece, n in ordinary.items()}
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.strings = [b"" if n in special else library.id_to_piece(n).replace(SPACE, " ").encode() for n in numbers]
        for byte, n in self.bytes.items():
            self.strings[n] = bytes([byte])
        self.known = Remembered(self.merged)

    def merged(self, word: str) -> bytes:
        """The ids of one word, as the bytes of 32-bit integers."""
        symbols, end, order = list(word), len(word), self.order
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [
            (order[joined], left, left + 1, joined) for left, joined in enumerate(map(str.__add__, word, word[1:])) if joined in order
        ]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            # Stale: one of the two is gone or has grown since.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (wider := joined + symbols[following]) in order:
                    heapq.heappush(agenda, (order[wider], left, following, wider))
            if (previous := before[left]) >= 0 and (wider := symbols[previous] + joined) in order:
                heapq.heappush(agenda, (order[wider], previous, left, wider))
        ids = array("i")
        for symbol in filter(None, symbols):
            if symbol in order:
                ids.append(self.ids[symbol])
            else:
                ids.extend(map(self.bytes.__getitem__, symbol.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text between the begin and end ids."""
        self.known.age()
        words = WORDS.findall((" " + text).replace(" ", SPACE)) if text else []
        own = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        return np.concatenate([[self.begin], own, [self.end]]).astype("<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(documents: DataFrame, model: str | None = None, compare: bool = False) -> DataFrame:
    """(doc_id, piece_ids, packed, decoded, agrees) of every row: the ids of the
    whole text, the same as unsigned 32-bit integers, least byte first, as
    training files hold them, and the text that they decode to. ``model`` is the
    path of a model file. With ``compare``, ``agrees`` tells whether the
    sentencepiece library gives the same ids, which takes half as long again;
    otherwise it is null."""
    shared = documents.sparkSession.sparkContext.broadcast(read_model(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                ids = [encoder.encode(text) for text in texts]
                agrees = [None] * len(ids)
                if compare:
                    expected = encoder.library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
                    agrees = [own.tolist() == other for own, other in zip(ids, expected)]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.array([], np.int32), *ids]))),
                    pa.array([one.tobytes() for one in ids], pa.binary()),
                    pa.array([encoder.decode(one) for one in ids], pa.string()),
                    pa.array(agrees, pa.bool_()),
                ], names=["doc_id", "piece_ids", "packed", "decoded", "agrees"])

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(encoded, "doc_id long, piece_ids array<int>, packed binary, decoded string, agrees boolean")


def piece_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """The number of ids and digests of the ids and of the decoded text, and the
    columns named in ``more``."""
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of its pieces and digests of its ids and
    of the text they decode to, to compare encodings without storing them, and
    whether the sentencepiece library gives it the same ids."""
    return piece_digests(encode_pieces(read_table(spark, tables_dir, "documents"), compare=True), "agrees")
