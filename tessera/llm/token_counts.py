"""Token counts of texts under a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts a word into the vocabulary pieces whose scores sum
highest.  An Aho-Corasick automaton finds every piece in a word in one pass, and
dynamic programming carries the best score and its number of pieces to each
place in the word.  Each distinct word is counted once in a task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.sources.tables import read_table

SPACE = "▁"
# An unknown character scores this much less than the least likely piece.
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 1_000_000


class PieceCounter:
    """Counts tokens as a unigram model with these ``(piece, score)`` pairs.

    Where two ways to a place score alike, the one whose last piece is longer
    wins, as in the tokenizer.  Characters that no piece covers are unknown, and
    neighbouring unknown ones are one token.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word, its leading space mark included."""
        size = len(word)
        best: list[float] = [0.0] + [-math.inf] * size
        count, unknown = [0] * (size + 1), [False] * (size + 1)

        def close(place: int) -> None:
            """All pieces that end at ``place`` are in; try the unknown token."""
            if word[place - 1] not in self._single and best[place - 1] + self._unknown > best[place]:
                best[place] = best[place - 1] + self._unknown
                count[place] = count[place - 1] + (not unknown[place - 1])
                unknown[place] = True

        closed = 0
        if len(self._pieces):
            # matches come by their end, longest first, so a later one must be better
            for last, (length, score) in self._pieces.iter(word):
                while closed < last:
                    closed += 1
                    close(closed)
                start = last + 1 - length
                if best[start] + score > best[last + 1]:
                    best[last + 1], count[last + 1], unknown[last + 1] = best[start] + score, count[start] + 1, False
        while closed < size:
            closed += 1
            close(closed)
        return count[size]

    def count(self, text: str | None) -> int:
        """Tokens of a text: a space begins a word and belongs to it, and so
        does a space before the text unless there is one."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if len(words) > 1 and not words[0]:
            words = words[1:]
        known = self._known
        counts = list(map(known.get, words))
        if None in counts:
            if len(known) > KEPT_WORDS:
                known.clear()
            for word in {w for w, n in zip(words, counts) if n is None}:
                known[word] = self.count_word(SPACE + word)
            counts = [self.count_word(SPACE + w) if w not in known else known[w] for w in words]
        return sum(counts)


def ranked_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model, scored as a unigram model by their
    rank: piece number r has a probability in proportion to 1/r (Zipf's law).
    It serves where a vocabulary comes with ranks only."""
    model = SentencePieceProcessor(model_file=model_path)
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(usable) + 1)))
    return [(model.id_to_piece(i), -math.log(rank) - total) for rank, i in enumerate(usable, 1)]


def token_count(text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    """Tokens of each whole text (null or empty: 0)."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)  # of fixed size: one tokenizer's pieces

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each row's text in ``count_col``,
    which replaces a column of that name."""
    return docs.withColumn(count_col, token_count(F.col(text_col), vocabulary))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every row of ``documents`` under the 32k-piece vocabulary in
    the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    return count_tokens(docs.select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")
