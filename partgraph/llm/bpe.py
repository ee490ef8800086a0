"""Byte-pair encoding and decoding of documents with a public vocabulary.

A word starts as a doubly linked list of symbols. A priority queue holds the
merge rank and place of every neighbouring pair. The lowest rank is merged
first; a queue entry whose pair has changed since is stale and skipped, so a
word of n symbols takes O(n log n) steps however long it is. Decoding joins
the vocabulary's strings.

Vocabulary files have the JSON layout of the ``tokenizers`` library with a
lower-casing normalizer, a split pattern, byte symbols and a word-end suffix;
other layouts are refused. Workers get the vocabulary from the driver, so the
file need not exist on them.

Defined results: null and empty texts have no tokens and decode to an empty
string; special tokens written out in a text become their own ids; repeated
rows are encoded alike; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Unicode white space as the vocabulary's patterns mean it; Python's own
# split() also takes the four separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
# Results that a worker remembers in one generation, and the longest string it
# remembers any for; both only bound memory.
REMEMBERED, LONGEST_REMEMBERED = 300_000, 64
ROWS_AT_ONCE = 256


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable, else the next free character from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(byte if byte in own else next(free)) for byte in range(256)]


class Vocabulary:
    """The parts of a vocabulary file that encoding and decoding need."""

    def __init__(self, content: str):
        whole = json.loads(content)
        model, (split, _) = whole["model"], whole["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in whole["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or whole["decoder"]:
            raise ValueError("the vocabulary file has a layout that this encoder doesn't know")
        self.pattern = split["pattern"]["Regex"].replace(r"\s", SPACE)
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in whole["added_tokens"]}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        self.strings = {number: string for string, number in (self.ids | self.special).items()}


class Remembered(dict):
    """Results of a function by string. Once ``REMEMBERED`` have gathered, they
    become the older generation, and those that are never asked for again go."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, string: str) -> bytes:
        result = self.older.get(string)
        if result is None:
            result = self.compute(string)
        if len(string) <= LONGEST_REMEMBERED:
            self[string] = result
        return result

    def age(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class Encoder:
    """Encodes texts, remembering the words it has met. Ids are kept as the
    bytes of 32-bit integers, which join fast."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges, self.strings, self.special = vocabulary.merges, vocabulary.strings, vocabulary.special
        symbols = _byte_symbols()
        self.inner = [vocabulary.ids[symbol] for symbol in symbols]
        self.last = [vocabulary.ids[symbol + vocabulary.suffix] for symbol in symbols]
        self.words = regex.compile(vocabulary.pattern)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.spaces = regex.compile(f"[{SPACE}]+")
        self.known_words, self.known_chunks = Remembered(self.merged), Remembered(self.chunk)

    def merged(self, word: str) -> bytes:
        """The token ids of one word."""
        data = word.encode("utf-8", "surrogatepass")
        ids = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        merges, end = self.merges, len(ids)
        queue = []
        for place in range(end - 1):
            if merge := merges.get((ids[place], ids[place + 1])):
                queue.append((merge[0], place, merge[1]))
        heapq.heapify(queue)
        while queue:
            rank, place, joined = heapq.heappop(queue)
            following = after[place]
            # Stale: the symbol is gone, or it or its neighbour has grown since.
            if ids[place] < 0 or following >= end or merges.get((ids[place], ids[following]), (-1,))[0] != rank:
                continue
            ids[place], ids[following] = joined, -1
            after[place] = following = after[following]
            if following < end:
                before[following] = place
                if merge := merges.get((joined, ids[following])):
                    heapq.heappush(queue, (merge[0], place, merge[1]))
            if (previous := before[place]) >= 0 and (merge := merges.get((ids[previous], joined))):
                heapq.heappush(queue, (merge[0], previous, merge[1]))
        return array("i", [number for number in ids if number >= 0]).tobytes()

    def chunk(self, chunk: str) -> bytes:
        """The token ids of text without white space."""
        words = self.words.findall(chunk.replace("Σ", "σ").lower())
        return b"".join(map(self.known_words.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a text."""
        self.known_chunks.age()
        self.known_words.age()
        text, parts = text or "", []
        for part in self.marks.split(text) if any(mark in text for mark in self.special) else [text]:
            if part in self.special:
                parts.append(array("i", [self.special[part]]).tobytes())
                continue
            part = unicodedata.normalize("NFC", part)
            chunks = self.spaces.split(part) if CONTROL_SEPARATORS.search(part) else part.split()
            parts += map(self.known_chunks.__getitem__, chunks)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings for the ids, a space between two."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file; by default that in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, token_ids, decoded) of every row: the ids of the whole text and
    the text that they decode to. ``vocabulary`` is the path of a vocabulary file."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.array([], np.int32), *ids]))),
                    pa.array([encoder.decode(one) for one in ids], pa.string()),
                ], names=["doc_id", "token_ids", "decoded"])

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(encoded, "doc_id long, token_ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of its tokens and digests of its ids and
    of the text they decode to, to compare encodings without storing them."""
    return token_digests(encode_documents(read_table(spark, tables_dir, "documents")))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
