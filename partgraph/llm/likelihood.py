"""Log-likelihood of documents under a unigram model of subword pieces.

The pieces and their first scores come from an existing public vocabulary.
The scores are fitted to the training documents by expectation maximization.
A word has many segmentations into pieces; all of them count. A forward
recursion in log space over the lattice of a word's pieces adds them up, so
the result is the word's marginal probability, and a document's is the product
over its words and the end of text. Characters that no piece covers are
spelled in bytes, so every text has a probability.

Each distinct word is scored once for the whole corpus. Documents then look
up their words: the ``FREQUENT`` most common ones in a table of that fixed size
that every task has, so that they are added up where the text is read, and the
others in a shuffled join, which has no hot keys left. All counts cover all
documents.

Defined results: null and empty texts have the end of text as only token;
documents without an id are used for training; repeated rows get equal
scores, and each adds to the counts; without training documents every count
is zero and the pieces keep the vocabulary's own scores.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partgraph.llm.text import NOT_ASCII_SPACE, lower_ascii, words, written
from partgraph.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
# No word holds white space, so this can only be the end of a text.
END = "\n"
WORD_START = "▁"
FREQUENT = 250_000
ROUNDS = 2
SMOOTHING = 0.1
BASE = np.uint64(0x9E3779B97F4A7C15)
FOLDS, HELD_OUT_FOLD = 7, 2


def held_out(doc_id: Column) -> Column:
    """True for the documents that the model may not learn from."""
    name = F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    return F.crc32(name) % FOLDS == HELD_OUT_FOLD


def read_pieces(path: str | None = None) -> tuple[list[str], np.ndarray]:
    """The vocabulary's pieces, which may start a word but not cross one, and
    their probabilities: 256 bytes, the end of text, then the pieces. A merge
    order, which is what its scores state, stands for a Zipf distribution."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    pieces, weights = [], [1e-5] * 257
    for number in range(model.get_piece_size()):
        piece, score = model.id_to_piece(number), model.get_score(number)
        ordinary = not (model.is_byte(number) or model.is_control(number) or model.is_unknown(number))
        if ordinary and WORD_START not in piece[1:]:
            pieces.append(piece)
            weights.append(1 / (1 - score))
    return pieces, np.array(weights) / sum(weights)


class Lattice:
    """Sums over all segmentations of words. ``log_p`` holds natural logs of
    256 bytes, the end of text and the pieces."""

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self.log_p = np.append(log_p, -np.inf)
        self.longest = max(map(len, pieces))
        hashes = np.array([self.hashed(np.frombuffer(piece.encode("utf-32-le"), "<u4")) for piece in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + 257

    @staticmethod
    def hashed(codes: np.ndarray) -> np.uint64:
        total = np.uint64(0)
        with np.errstate(over="ignore"):
            for code in codes:
                total = total * BASE + np.uint64(code)
        return total

    def edges(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each piece length from 1 on: the piece at each place, or -1.
        ``codes`` has a row for each word, all of one length."""
        n, length = codes.shape
        prefixes, found, power = np.zeros((n, length + 1), np.uint64), [], np.uint64(1)
        for at in range(length):
            prefixes[:, at + 1] = prefixes[:, at] * BASE + codes[:, at]
        for size in range(1, min(self.longest, length) + 1):
            with np.errstate(over="ignore"):
                power = power * BASE
            spans = prefixes[:, size:] - prefixes[:, :-size] * power
            at = np.minimum(np.searchsorted(self.hashes, spans), len(self.hashes) - 1)
            found.append(np.where(self.hashes[at] == spans, self.numbers[at], -1))
        return found

    def spelled(self, codes: np.ndarray) -> np.ndarray:
        """The log probability of each character in bytes."""
        known, places = np.unique(codes, return_inverse=True)
        costs = np.array([self.log_p[list(chr(int(code)).encode())].sum() for code in known])
        return costs[places].reshape(codes.shape)

    def forward(self, edges: list[np.ndarray], spelled: np.ndarray) -> np.ndarray:
        """Log probability of each word's first characters, over all segmentations."""
        n, length = spelled.shape
        sums = np.zeros((n, length + 1))
        for at in range(1, length + 1):
            ways = [sums[:, at - 1] + spelled[:, at - 1]]
            ways += [sums[:, at - size] + self.log_p[edges[size - 1][:, at - size]] for size in range(1, min(len(edges), at) + 1)]
            sums[:, at] = _log_sum(ways)
        return sums

    def backward(self, edges: list[np.ndarray], spelled: np.ndarray) -> np.ndarray:
        n, length = spelled.shape
        sums = np.zeros((n, length + 1))
        for at in range(length - 1, -1, -1):
            ways = [sums[:, at + 1] + spelled[:, at]]
            ways += [sums[:, at + size] + self.log_p[edges[size - 1][:, at]] for size in range(1, min(len(edges), length - at) + 1)]
            sums[:, at] = _log_sum(ways)
        return sums

    def expected(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each byte and piece is used, weighted over all segmentations."""
        edges, spelled = self.edges(codes), self.spelled(codes)
        before, after = self.forward(edges, spelled), self.backward(edges, spelled)
        whole, used = before[:, -1:], np.zeros(len(self.log_p))
        for size, numbers in enumerate(edges, 1):
            share = np.exp(before[:, :-size] + self.log_p[numbers] + after[:, size:] - whole) * counts[:, None]
            used += np.bincount(numbers.ravel() % len(used), share.ravel(), len(used))
        in_bytes = np.exp(before[:, :-1] + spelled + after[:, 1:] - whole) * counts[:, None]
        known, places = np.unique(codes, return_inverse=True)
        for code, share in zip(known, np.bincount(places.ravel(), in_bytes.ravel())):
            for byte in chr(int(code)).encode():
                used[byte] += share
        return used[:-1]


def _log_sum(ways: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(ways)
    most = stacked.max(axis=0)
    return most + np.log(np.exp(stacked - most).sum(axis=0))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, codes) of the words of each length, a bounded number at once."""
    lengths = np.array([len(word) for word in words])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        step = max(1, (1 << 18) // (lengths[group[0]] + 1))
        for at in range(0, len(group), step):
            own = group[at : at + step]
            joined = "".join(WORD_START + words[i] for i in own)
            yield own, np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64).reshape(len(own), -1)


def fitted(vocabulary: DataFrame, pieces: list[str], start: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of bytes, end and pieces, fitted to (token, count).
    What comes back in each round is as long as the piece vocabulary."""
    probabilities = start
    for _ in range(rounds):
        log_p = np.log(probabilities)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, used = Lattice(pieces, log_p), np.zeros(len(log_p))
            for batch in batches:
                tokens, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)
                ends = np.array([token == END for token in tokens], bool)
                used[256] += counts[ends].sum()
                counts = np.where(ends, 0, counts)
                for own, codes in _by_length(tokens):
                    used += lattice.expected(codes, counts[own])
            places = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(used[places])], names=["piece", "used"])

        rows = vocabulary.select("token", "count").filter("count > 0").mapInArrow(expected, "piece long, used double")
        totals = np.full(len(log_p), SMOOTHING)
        found = rows.groupBy("piece").agg(F.sum("used")).collect()
        if not found:
            break
        for piece, used in found:
            totals[piece] += used
        probabilities = totals / totals.sum()
    return np.log(probabilities)


def spelled_words(documents: DataFrame) -> DataFrame:
    """(word, token, count, uses) of every spelling in the corpus: its token in
    lower case, how often that occurs in training documents, and how often the
    spelling occurs at all."""
    tokens = documents.select(
        held_out(F.col("doc_id")).alias("held_out"), F.explode(F.array_append(words(F.col("text")), END)).alias("word")
    )
    spellings = tokens.groupBy("word").agg(F.count_if(~F.col("held_out")).alias("own"), F.count(F.lit(1)).alias("uses"))
    lowered = spellings.withColumn("token", lower_ascii(F.col("word")))
    return lowered.select("word", "token", F.sum("own").over(Window.partitionBy("token")).alias("count"), "uses")


def scored_words(vocabulary: DataFrame, pieces: list[str], log_p: np.ndarray) -> DataFrame:
    """Add each word's log10 probability, summed over all its segmentations."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, log_p)
        for batch in batches:
            tokens = batch.column(1).to_pylist()
            scores = np.zeros(len(tokens))
            for own, codes in _by_length(tokens):
                scores[own] = lattice.forward(lattice.edges(codes), lattice.spelled(codes))[:, -1]
            scores[[token == END for token in tokens]] = log_p[256]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(scores / np.log(10))],
                names=["word", "count", "uses", "log_p"],
            )

    return vocabulary.select("word", "token", "count", "uses").mapInArrow(scored, "word string, count long, uses long, log_p double")


def _looked_up(documents: DataFrame, frequent: DataFrame) -> DataFrame:
    """Rows that a document's scores are the sum of: one with the sums over its
    ``frequent`` words, and one for each other word with its count ``n``."""
    table = frequent.select("word", "base", "log_p", "known").toPandas()
    places = {word: place for place, word in enumerate(table["word"])}
    shared = documents.sparkSession.sparkContext.broadcast((places, table[["base", "log_p", "known"]].to_numpy(float)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (places, values), one_word = shared.value, re.compile(NOT_ASCII_SPACE + "+")
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch, sums, rows, others, counts = whole.slice(at, 1024), [], [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    own = Counter(one_word.findall(text or ""))
                    own[END] = 1
                    found = [(places[word], n) for word, n in own.items() if word in places]
                    at_places, n_each = np.array(found, np.int64).reshape(-1, 2).T
                    sums.append((n_each.sum(), *(n_each @ values[at_places])))
                    rare = [word for word in own if word not in places]
                    rows += [row] * len(rare)
                    others += rare
                    counts += map(own.__getitem__, rare)
                n, base, log_p, known = np.array(sums, float).reshape(-1, 4).T
                names = [batch.column(name) for name in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays([
                    *names, pa.nulls(len(n), pa.string()), pa.array(n.astype(np.int64)), pa.array(np.ones(len(n), np.int64)),
                    pa.array(base), pa.array(log_p), pa.array(known.astype(np.int64)),
                ], names=fields)
                yield pa.RecordBatch.from_arrays([
                    *(name.take(pa.array(rows, pa.int64())) for name in names), pa.array(others, pa.string()), pa.array(counts, pa.int64()),
                    pa.array(np.zeros(len(rows), np.int64)), *(pa.nulls(len(rows), kind) for kind in (pa.float64(), pa.float64(), pa.int64())),
                ], names=fields)

    schema = "doc_id long, text_hash long, word string, n long, copies long, base double, log_p double, known long"
    fields = [field.split()[0] for field in schema.split(", ")]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(summed, schema)


def score_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document its log10 probability under the piece model (``score``) and
    under smoothed word counts (``base_score``). ``vocabulary`` is the path of a
    sentencepiece model file."""
    spelled = written(spelled_words(documents), "spelled-words")
    totals = spelled.groupBy("token").agg(F.first("count").alias("count")).agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    pieces, start = read_pieces(vocabulary)
    tokens = spelled.groupBy("token").agg(F.first("count").alias("count"))
    scored = written(scored_words(spelled, pieces, fitted(tokens, pieces, start)), "scored-words")
    base = F.log10((F.col("count") + 1) / F.lit(float(totals[0] + totals[1] + 1)))
    looked_up = scored.select("word", base.alias("base"), "log_p", (F.col("count") > 0).cast("long").alias("known"), "uses")
    frequent = written(looked_up.orderBy(F.desc("uses"), "word").limit(FREQUENT), "frequent-words").drop("uses")

    parts = written(_looked_up(documents, frequent), "document-words")
    counted = F.col("n")
    others = parts.filter("word IS NOT NULL").select("doc_id", "text_hash", "word", "n", "copies").join(
        looked_up.select("word", "base", "log_p", "known"), "word"
    ).select("doc_id", "text_hash", "n", "copies", *[(counted * F.col(name)).alias(name) for name in ("base", "log_p", "known")])
    sums = parts.filter("word IS NULL").drop("word").unionByName(others).groupBy("doc_id", "text_hash").agg(
        F.sum("copies").alias("copies"), F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.sum("base").alias("base_score"), F.sum("log_p").alias("score"),
    )
    # Repeated rows were summed together; each gets its share back.
    copies = F.col("copies")
    return sums.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        (F.col("n_tokens") / copies).cast("long").alias("n_tokens"), (F.col("n_known") / copies).cast("long").alias("n_known"),
        F.lit(totals[0]).cast("long").alias("train_tokens"),
        (F.col("base_score") / copies).alias("base_score"), (F.col("score") / copies).alias("score"),
        F.explode(F.sequence(F.lit(1), copies)).alias("copy"),
    ).drop("copy")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood scores of every document; six of seven folds train the model."""
    return score_documents(read_table(spark, tables_dir, "documents"))
