"""Language of texts, and of the spans of texts that mix languages.

A word's script leaves the languages that are written in it.  Those are scored
by the word's letter sequences (naive Bayes over character n-grams, trained on
labelled documents), and the Viterbi algorithm finds the best sequence of
languages over all words, where every change of language costs a penalty.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, work_root
from tessera.llm.workers import free_memory
from tessera.sources.tables import read_table

UNDETERMINED = "und"
# Labelled documents the model is trained on: about so many, spread over all.
TRAINING_DOCUMENTS = 4000
# Of every language at least about so many, or all there are.
LANGUAGE_DOCUMENTS = 100
# What a change of language costs, in natural logarithms of probability: about
# three words' worth of evidence, so single foreign words don't make a span.
SWITCH_PENALTY = 12.0
# Letter sequences of one to so many characters, in so many hashed bins.
LONGEST, BINS = 4, 1 << 18
# A language is written in a script that has this share of its letters.
SCRIPT_SHARE = 0.02
# Distinct words whose scores a task keeps at hand, words that are searched
# together, words that are held as text at once, and new ones scored at once.
KEPT_WORDS, BATCH_WORDS, SPLIT_WORDS, LEARNT_WORDS = 300_000, 1_500_000, 100_000, 10_000

# First and last code points of scripts that tell languages apart (Unicode).
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


class _Letters:
    """Lookup tables over all code points, built once in a worker."""

    tables: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def get(cls) -> tuple[np.ndarray, np.ndarray]:
        """Whether a code point is a letter, and the number of its script (0:
        none of the above)."""
        if cls.tables is None:
            letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
            script = np.zeros(0x110000, dtype=np.int8)
            for number, ranges in enumerate(SCRIPTS.values(), 1):
                for first, last in ranges:
                    script[first : last + 1] = number
            cls.tables = letter, script * letter
        return cls.tables


def _sequences(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter sequences of a lower-case text: the place where each ends and its
    bin, then for every character whether it is a letter, and its script.
    What isn't a letter counts as a border and ends sequences."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters, scripts = _Letters.get()
    letter = letters[code]
    value = np.where(letter, code, 0).astype(np.uint64)
    places, bins = [], []
    run = value.copy()
    inside = np.ones(len(code), dtype=bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            # a border may stand first or last in a sequence, not within
            run[length - 1 :] = run[length - 1 :] * np.uint64(0x100000001B3) + value[: len(code) - length + 1] + np.uint64(length)
            inside[: length - 1] = False
            if length > 2:
                inside[length - 1 :] &= letter[1 : len(code) - length + 2]
        use = np.flatnonzero(inside & (letter if length == 1 else (letter | np.roll(letter, 1))))
        mixed = run[use] * np.uint64(0x9E3779B97F4A7C15)
        places.append(use)
        bins.append((mixed >> np.uint64(40)).astype(np.int64) % BINS)
    return np.concatenate(places), np.concatenate(bins), letter, scripts[code]


def train(texts: list[str], labels: list[str]) -> bytes:
    """A model from labelled texts: the languages, the log probability of every
    bin in each, and the scripts each is written in."""
    languages = sorted(set(labels))
    counts, scripts = np.zeros((len(languages), BINS)), np.zeros((len(languages), len(SCRIPTS) + 1))
    for text, label in zip(texts, labels):
        if text:
            _, bins, letter, script = _sequences(f" {text.lower()} ")
            row = languages.index(label)
            counts[row] += np.bincount(bins, minlength=BINS)
            scripts[row] += np.bincount(script[letter], minlength=len(SCRIPTS) + 1)
    smoothed = counts + 0.5
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32)
    written = scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    out = io.BytesIO()
    np.savez_compressed(out, languages=np.array(languages, dtype=str), weights=weights, written=written)
    return out.getvalue()


class Detector:
    """Labels texts with a model from :func:`train`."""

    def __init__(self, model: bytes, penalty: float = SWITCH_PENALTY):
        stored = np.load(io.BytesIO(model))
        self.languages = [str(x) for x in stored["languages"]]
        self._weights, self._written, self._penalty = stored["weights"], stored["written"], penalty
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.languages)), dtype=np.float32)
        self._letters = np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Score new words and keep the scores."""
        text = " " + " ".join(words) + " "
        places, bins, letter, script = _sequences(text)
        ends = np.cumsum([len(w) + 1 for w in words])
        n = len(words)
        owner = np.searchsorted(ends, np.arange(len(text)), side="left")  # a word owns its letters and the space after
        owner = np.minimum(owner, n - 1)
        scores = np.empty((n, len(self.languages)))
        for column in range(len(self.languages)):
            scores[:, column] = np.bincount(owner[places], weights=self._weights[bins, column], minlength=n)
        letters = np.bincount(owner[letter], minlength=n)
        # candidates: the languages written in the script of the word's letters
        first = np.full(n, -1)
        at = np.flatnonzero(letter)[::-1]
        first[owner[at]] = script[at]
        allowed = self._written.T[first]
        allowed[~allowed.any(axis=1)] = True
        scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 3 * self._penalty)
        scores -= scores.max(axis=1, keepdims=True)
        scores[letters == 0] = 0
        self._number.update(zip(words, range(len(self._number), len(self._number) + n)))
        self._scores = np.vstack([self._scores, scores.astype(np.float32)])
        self._letters = np.concatenate([self._letters, letters])

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[tuple[int, str]]]]:
        """For each text its main language, the share of its letters in that
        language, and its spans as ``(number of words, language)`` in order."""
        if not self.languages:
            yield from [(UNDETERMINED, 0.0, [])] * len(texts)
            return
        numbered: list[np.ndarray] = []
        waiting: list[list[str]] = []
        held = size = 0
        for text in texts:
            waiting.append((text or "").lower().split())
            held += len(waiting[-1])
            if held >= SPLIT_WORDS:
                numbered += self._numbers(waiting)
                size += held
                waiting, held = [], 0
            if size >= BATCH_WORDS:
                yield from self._label(numbered)
                numbered, size = [], 0
                if len(self._number) > KEPT_WORDS:
                    self._forget()
        yield from self._label(numbered + self._numbers(waiting))
        if len(self._number) > KEPT_WORDS:
            self._forget()

    def _numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's words as rows of the score table."""
        new = list({w for words in texts for w in words if w not in self._number})
        for start in range(0, len(new), LEARNT_WORDS):
            self._learn(new[start : start + LEARNT_WORDS])
        return [np.array([self._number[w] for w in words], dtype=np.int32) for words in texts]

    def _label(self, texts: list[np.ndarray]) -> list[tuple[str, float, list[tuple[int, str]]]]:
        out: list = [(UNDETERMINED, 0.0, [])] * len(texts)
        order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        while order:
            # texts of like length together: padded, they hold few more words
            longest = len(texts[order[-1]])
            take = max(1, min(len(order), 1024, BATCH_WORDS // (max(longest, 1) * len(self.languages))))
            chosen, order = order[-take:], order[:-take]
            lengths = np.array([len(texts[i]) for i in chosen])
            if not lengths.any():
                continue
            codes = np.zeros((longest, take), dtype=np.int32)
            inside = np.arange(longest)[:, None] < lengths
            codes.T[inside.T] = np.concatenate([texts[i] for i in chosen])
            paths = self._viterbi(np.where(inside[:, :, None], self._scores[codes], np.float32(0)))
            letters = np.where(inside, self._letters[codes], 0)
            in_language = np.stack([(letters * (paths == k)).sum(axis=0) for k in range(len(self.languages))], axis=1)
            for column, text in enumerate(chosen):
                total = in_language[column].sum()
                if total:
                    path = paths[: lengths[column], column]
                    borders = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
                    spans = [(b - a, self.languages[path[a]]) for a, b in zip(borders, borders[1:])]
                    best = int(in_language[column].argmax())
                    out[text] = (self.languages[best], float(in_language[column, best] / total), spans)
        return out

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """The best language of every word (words x texts), given the scores of
        words x texts x languages."""
        steps, texts, _ = scores.shape
        best, rows = scores[0].astype(np.float64), np.arange(texts)
        leaders, changed = np.zeros((steps, texts), dtype=np.int16), np.zeros(scores.shape, dtype=bool)
        for step in range(1, steps):
            leader = best.argmax(axis=1)
            entry = best[rows, leader][:, None] - self._penalty
            leaders[step], changed[step] = leader, entry > best
            best = np.maximum(best, entry) + scores[step]
        path = np.zeros((steps, texts), dtype=np.int16)
        path[-1] = best.argmax(axis=1)
        for step in range(steps - 1, 0, -1):
            path[step - 1] = np.where(changed[step, rows, path[step]], leaders[step], path[step])
        return path


_SPANS = "array<struct<words:int,lang:string>>"
_detectors: dict[int, Detector] = {}


def language_of(text: Column, model: bytes) -> Column:
    """``struct<lang, score, spans>`` of a text column, by ``model``."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # a few megabytes for each ten languages

    @F.pandas_udf(f"lang string, score double, spans {_SPANS}")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        detector = Detector(shared.value)
        for texts in batches:
            rows = [(a, b, [{"words": n, "lang": c} for n, c in spans]) for a, b, spans in detector.label(texts.tolist())]
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])
        del detector
        free_memory()

    return label.asNondeterministic()(text)  # evaluated once, also where a filter reads it


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, whose documents are never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    yield pa.RecordBatch.from_arrays([pa.array([train([r["text"] for r in rows], [r["lang"] for r in rows])], pa.binary())], names=["model"])


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> bytes:
    """A model from about ``TRAINING_DOCUMENTS`` of the labelled rows that are
    not held out, and at least about ``LANGUAGE_DOCUMENTS`` of each label,
    chosen by a hash of the id."""
    work_root(docs.sparkSession)
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    sizes = labelled.groupBy(F.col(label_col).alias("lang")).agg(F.count(F.lit(1)).alias("size")).checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 1
    place = F.xxhash64("id")
    chosen = (F.pmod(place, F.lit(total)) < TRAINING_DOCUMENTS) | (F.pmod(place, "size") < LANGUAGE_DOCUMENTS)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang"))
    sample = rows.join(broadcast_if_small(sizes), "lang").where(chosen).select("text", "lang").repartition(1)
    found = sample.mapInArrow(_train, "model binary").first()
    return bytes(found["model"]) if found else train([], [])


def with_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """``docs`` with a column ``language``: ``struct<lang, score, spans>``.

    The model is trained on the rows' own labels (see :func:`train_on`) and
    reads nothing but the text.  ``lang`` is the language of most letters and
    ``score`` its share of them; null texts and texts without letters are
    ``und`` with score 0.  Letters of a script that no learned language uses
    are judged among all languages.  A column named ``language`` is replaced.
    """
    return docs.withColumn("language", language_of(F.col(text_col), train_on(docs, id_col, text_col, label_col)))


def keep_determined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """``docs`` without texts whose language can't be told; a missing label is
    filled in with the language found."""
    labelled = docs.select(
        F.struct(*docs.columns).alias("row"), language_of(F.col(text_col), train_on(docs, id_col, text_col, label_col)).alias("found")
    ).where(F.col("found.lang") != UNDETERMINED)
    label = F.coalesce(F.col("row")[label_col], F.col("found.lang"))
    return labelled.select(*[(label if c == label_col else F.col("row")[c]).alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of ``documents``, with whether it was held out."""
    docs = read_table(spark, tables_dir, "documents")
    return with_languages(docs.select("doc_id", "text", "lang")).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.spans").alias("spans"),
    )
