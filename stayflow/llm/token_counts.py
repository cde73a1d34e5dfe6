"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; a dynamic program carries the best
score and its number of pieces to each position. Of equal scores, the path whose last piece starts first
wins, as in the tokenizer libraries. No piece reaches across the start of a word, so words are counted by
themselves, and frequent ones once for each task.

Model files of merged pairs hold the order of merges, not probabilities. The probability of a piece is
therefore taken from how often the model's own segmentation of all documents uses it.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
#: How far the score of an unknown character lies below the worst piece's.
UNKNOWN_PENALTY = 10.0
#: Distinct words that a task remembers, and the length from which words are not worth it; some 150 MB at most.
WORDS_KEPT = 1_000_000
LONG_WORD = 40
#: Distinct words that are segmented together when pieces are counted.
WORDS_COUNTED = 300_000
WORDS = re.compile(f"{WORD_START}*[^{WORD_START}\n]+|{WORD_START}+|\n+")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file, by default in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _pieces(model: sentencepiece.SentencePieceProcessor) -> dict[int, str]:
    """Pieces by id, without control and byte pieces."""
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {i: model.id_to_piece(i) for i in ids}


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """Pieces and scores as they stand in a model file; those of merged pairs are no probabilities (see fit_pieces)."""
    model = sentencepiece.SentencePieceProcessor(model_proto=read_model(folder, name))
    return [(piece, model.get_score(i)) for i, piece in _pieces(model).items()]


def split_words(text: str) -> list[str]:
    """Parts of a text that no piece reaches across."""
    return WORDS.findall(WORD_START + text.replace(" ", WORD_START)) if text else []


def fit_pieces(docs: DataFrame, model: bytes) -> list[tuple[str, float]]:
    """Pieces of a model with the logarithms of their probabilities in the texts of docs.

    All texts are segmented by the model itself, each word once for all its places in many texts. Each piece
    counts once more than it occurs, so that those that do not occur stay possible.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under 1 MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        before = own.encode("\n")  # a line break ends a word, so what follows it is segmented by itself
        found = np.zeros(own.get_piece_size(), np.int64)
        words: Counter[str] = Counter()

        def add() -> None:
            encoded = [ids[len(before) :] for ids in own.encode(["\n" + word for word in words], num_threads=1)]
            times = np.repeat(np.fromiter(words.values(), np.int64), [len(ids) for ids in encoded])
            np.add.at(found, np.fromiter(chain.from_iterable(encoded), np.int64), times)
            words.clear()

        for batch in batches:
            for text in batch.column("text").to_pylist():
                words.update(split_words(text or ""))
            if len(words) >= WORDS_COUNTED:
                add()
        add()
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["piece", "times"])

    counts = docs.select("text").mapInArrow(count, "piece int, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    times = {row.piece: row.times for row in counts.collect()}  # a row for each piece of the vocabulary at most
    pieces = _pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
    total = sum(times.get(i, 0) + 1 for i in pieces)
    return [(piece, math.log((times.get(i, 0) + 1) / total)) for i, piece in pieces.items()]


class PieceCounter:
    """Counts the pieces of the best segmentation; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        inner = "".join(piece.lstrip(WORD_START) for piece, _ in pieces)
        if WORD_START in inner or "\n" in inner:
            raise ValueError("a piece reaches across words or lines")
        self.known = _Known(self.word)

    def word(self, word: str) -> tuple[int, float]:
        best, count, done = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1), 0
        if self.single.issuperset(word):  # as nearly always: every place can be reached by known pieces
            for last, (length, score) in self.automaton.iter(word):
                last += 1
                score += best[last - length]
                if score > best[last]:
                    best[last], count[last] = score, count[last - length] + 1
            return count[-1], best[-1]

        def close(upto: int) -> None:
            for at in range(done + 1, upto + 1):
                if (c := word[at - 1]) not in self.single and best[at - 1] + self.unknown > best[at]:
                    best[at], count[at] = best[at - 1] + self.unknown, count[at - 1] + len(c.encode("utf-8", "replace"))

        for last, (length, score) in self.automaton.iter(word):  # by end, longest first
            if last > done:
                close(last)
                done = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], count[last + 1] = best[start] + score, count[start] + 1
        close(len(word))
        return count[-1], best[-1]

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces and total score of each text; a null or empty text has none."""
        if len(self.known) >= WORDS_KEPT:
            self.known = _Known(self.word)
        places, lengths = array("q"), []
        for text in texts:
            words = split_words(text or "")
            places.extend(map(self.known.__getitem__, words))
            lengths.append(len(words))
        at, owner = np.array(places, np.int64), np.repeat(np.arange(len(texts)), lengths)
        total = lambda values: np.bincount(owner, np.array(values)[at], len(texts))
        return total(self.known.counts).astype(np.int64), total(self.known.scores).astype(np.float64)  # without words, they are integers


class _Known(dict):
    """The place of each word in the lists of counts and scores; new words are added when looked up."""

    def __init__(self, segment: Callable[[str], tuple[int, float]]):
        self.segment, self.counts, self.scores = segment, array("q"), array("d")

    def __missing__(self, word: str) -> int:
        count, score = self.segment(word)
        self.counts.append(count)
        self.scores.append(score)
        if len(word) < LONG_WORD:
            self[word] = len(self.counts) - 1
        return len(self.counts) - 1


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens, score) for each row of docs, over its whole text.

    A null or empty text has no tokens and score 0. Repeated rows are all returned; an empty table gives
    an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, under 1 MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts, scores = counter.texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(scores)], ["doc_id", "n_tokens", "score"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, score double")
