"""Toxicity scores of texts whose insults may be disguised.

Writers hide words from filters by swapping letters for digits and signs, by
spacing letters out or by repeating them. This is treated as a noisy channel:
each character may stand for several letters, or for none, and the most likely
word is read off that lattice with the Viterbi algorithm, under a model of the
corpus's own letter sequences. The restored words are then looked up in a
lexicon of words and word beginnings that labelled toxic texts favour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.corpus import remainder, table
from catalogkit.llm.labelled import fit_logistic, labelled_sample, probability

# Labelled texts that the lexicon and the probabilities are fitted on.
FIT_ROWS = 20_000
THRESHOLD = 0.7
# The letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
SEPARATORS = " .-_*"
# Log probabilities of the channel: a sign read as a letter or as itself, a
# separator or a repeated letter left out or kept.
AS_LETTER, AS_ITSELF, LEFT_OUT, KEPT = log(0.9), log(0.1), log(0.95), log(0.05)
SPACED = re.compile(r"(?<!\S)[^\w\s]?\S(?: \S){2,}(?!\w)")
# What stands around a word and for no letter; signs at its end may be letters or not.
PLAIN_ENDS = re.compile(r"^[^\w@$!|+]+|(?:[^\w@$!|+]|_)+$")
SIGNS_AT_END = re.compile(r"[\W_]+$")
# Digits with single signs are numbers and amounts, not words.
READABLE = re.compile(r"[^\W\d_]|[@$!|+]{2}")
REPEATED = re.compile(r"([^\W\d_])\1\1")
DOUBLED = re.compile(r"([^\W\d_])\1+")
WORD_BEGINNINGS = range(4, 8)
# Words with doubled letters are ordinary if so many texts that are not toxic hold them.
ORDINARY_TEXTS = 2
# How many standard errors a word's log odds must be above zero, and are lowered by.
CAUTION = 2.0
# Words whose reading one process remembers. Most different words never come back,
# so only those met in a second text are remembered.
REMEMBERED = 100_000
# Marks of the words that were met, by hash.
MARKS = 1 << 22
# Words whose weight one process remembers.
WEIGHTS = 100_000

# Letters are symbols 1 to 26, other alphabets' letters 27, all else 0.
SYMBOLS = 28
SYMBOL = np.zeros(256, dtype=np.int64)
SYMBOL[0x80:] = 27
SYMBOL[ord("a"):ord("z") + 1] = range(1, 27)
SYMBOL[ord("A"):ord("Z") + 1] = range(1, 27)


def symbol(character: str) -> int:
    return int(SYMBOL[min(ord(character), 255)]) if character.isalpha() else 0


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a symbol after two others, counted over all texts.

    The counts have at most 28**3 rows, whatever the size of the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                b = np.frombuffer(b"  " + text.as_py().encode() + b" ", dtype=np.uint8)
                s = SYMBOL[b[b & 0xC0 != 0x80]]
                counts += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["run", "n"])

    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("body")).mapInArrow(run, "run long, n long")
    counts = np.full(SYMBOLS ** 3, 0.5)
    for r in rows.groupBy("run").agg(F.sum("n").alias("n")).collect():
        counts[r["run"]] += r["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(2, keepdims=True))


def readings(character: str, previous: str) -> list[tuple[str, float]]:
    """What a character may stand for, with log probabilities; "" is nothing."""
    if character in STANDS_FOR:
        return [(x, AS_LETTER) for x in STANDS_FOR[character]] + [(character, AS_ITSELF)]
    if character in SEPARATORS:
        return [("", LEFT_OUT), (" ", KEPT)]
    if character == previous:
        return [("", LEFT_OUT), (character, KEPT)]
    return [(character, 0.0)]


def restore(disguised: str, model: list) -> str:
    """The likeliest reading of ``disguised``; ``model`` is the letter model as nested lists."""
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    previous = ""
    for character in disguised:
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for letter, chance in readings(character, previous):
            s = symbol(letter) if letter else -1
            for (a, b), (score, read) in paths.items():
                if s < 0:
                    at, total = (a, b), score + chance
                else:
                    at, total = (b, s), score + chance + model[a][b][s]
                    read = (read, letter)
                if at not in following or total > following[at][0]:
                    following[at] = (total, read)
        paths, previous = following, character
    read = max((score + model[a][b][0], i, read) for i, ((a, b), (score, read)) in enumerate(paths.items()))[2]
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def lexicon_keys(word: str) -> list[str]:
    """A word, marked as whole, and its beginnings: insults are inflected."""
    return [word + "$", *(word[:n] for n in WORD_BEGINNINGS if n <= len(word))]


class WordWeights(dict):
    """The weight of each word in a lexicon, looked up when first asked for."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        weight = self[word] = max([self.lexicon.get(k, 0.0) for k in lexicon_keys(word)])
        return weight


class Reader:
    """Lists the words of a text, disguised ones restored.

    Signs at a word's end and doubled letters may be a disguise or not. With a
    lexicon the reading that weighs most counts, the plain one if none does.
    Without a lexicon the words count with and without the signs, and doubled
    letters are taken as written.
    """

    def __init__(self, letters: np.ndarray, lexicon: dict[str, float] | None = None):
        self.model = letters.tolist()
        self.met = bytearray(MARKS)
        self.known: dict[str, tuple[str, ...]] = {}
        self.lexicon = lexicon
        self.weights = WordWeights(lexicon or {})
        self.single_letters = {DOUBLED.sub(r"\1", k) for k, weight in (lexicon or {}).items() if weight > 0}

    def restored(self, core: str) -> tuple[str, ...]:
        if core.isalpha() and not REPEATED.search(core):
            return (core,)
        if READABLE.search(core):
            core = restore(core, self.model)
        return tuple(w for w in re.split(r"[\W\d_]+", core) if w)

    def may_hide(self, word: str) -> bool:
        """Whether ``word`` is not in the lexicon, but may be without some of its doubled letters."""
        if not DOUBLED.search(word) or word + "$" in self.lexicon or self.weights[word]:
            return False
        single = DOUBLED.sub(r"\1", word)
        return any(k in self.single_letters for k in (single + "$", *(single[:n] for n in range(1, WORD_BEGINNINGS.stop))))

    def weight(self, words: tuple[str, ...]) -> float:
        return max(map(self.weights.__getitem__, words), default=0.0)

    def read(self, token: str) -> tuple[str, ...]:
        core = PLAIN_ENDS.sub("", token)
        plain = core if core.isalpha() else SIGNS_AT_END.sub("", core)
        found = [self.restored(plain)]
        if plain != core:
            found.append(self.restored(core))
        if self.lexicon is None:
            return tuple(w for words in found for w in words)
        if plain.isalpha() and self.may_hide(plain):
            found.append((restore(plain, self.model),))
        return max(found, key=self.weight) if len(found) > 1 else found[0]

    def words(self, text: str) -> set[str]:
        text = text.lower()
        tokens = set(text.split())
        tokens.update(m[0] for m in SPACED.finditer(text))
        found: set[str] = set()
        for token in tokens:
            words = self.known.get(token)
            if words is None:
                words = self.read(token)
                mark = hash(token) % MARKS
                if self.met[mark]:
                    if len(self.known) > REMEMBERED:
                        self.known.clear()
                        self.met = bytearray(MARKS)
                    self.known[token] = words
                else:
                    self.met[mark] = 1
            found.update(words)
        return found

    def evidence(self, text: str) -> tuple[float, float, float]:
        """The sum and the largest of the words' weights, and the log of the number of words."""
        weights = [*map(self.weights.__getitem__, self.words(text))]
        if len(self.weights) > WEIGHTS:
            self.weights.clear()
        return sum(weights), max(weights, default=0.0), log(1 + len(weights))


class Model(NamedTuple):
    letters: np.ndarray
    lexicon: dict[str, float]
    weights: np.ndarray


def fit_lexicon(sample: DataFrame, letters: np.ndarray) -> dict[str, float]:
    """Log odds of words and beginnings in toxic against other texts, cautiously low.

    Only positive ones are listed, and ordinary words with doubled letters as zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = Reader(letters), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                counts[label.as_py()].update({k for w in reader.words(text.as_py()) for k in lexicon_keys(w)})
        keys = list(counts[1] | counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in counts)],
                                         names=["key", "other", "toxic"])

    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = [F.log((F.col(c) + 0.5) / (texts.get(label, 0) + 1.0)) for c, label in (("toxic", 1), ("other", 0))]
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    ordinary = F.col("key").rlike(r"(\p{L})\1.*\$$") & (F.col("other") >= ORDINARY_TEXTS)
    weights = (sample.select("body", "label").mapInArrow(run, "key string, other long, toxic long")
               .groupBy("key").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
               .select("key", F.greatest(share[0] - share[1] - CAUTION * error, F.lit(0.0)).alias("weight"), ordinary.alias("ordinary"))
               .where("weight > 0 or ordinary"))
    return {r["key"]: r["weight"] for r in weights.collect()}


def fit(docs: DataFrame, sample: DataFrame, text_col: str = "text") -> Model:
    """The letter model from all of ``docs``, the rest from a bounded labelled sample.

    Three tenths of the sample set the probabilities. Without toxic texts in it
    every text scores near zero.
    """
    letters = letter_model(docs, text_col)
    model = Model(letters, fit_lexicon(sample.where("part >= 3"), letters), np.zeros(4))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters, model.lexicon)
        for batch in batches:
            evidence = np.array([reader.evidence(t.as_py()) for t in batch.column(0)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(pa.array, evidence.T), batch.column(1)], names=["total", "most", "size", "label"])

    checked = np.array(sample.where("part < 3").select("body", "label").mapInArrow(run, "total double, most double, size double, label int").collect(),
                       dtype=np.float64).reshape(-1, 4)
    if not checked[:, 3].any():
        return model._replace(weights=np.array([1.0, 0.0, 0.0, -5.0]))
    return model._replace(weights=fit_logistic(checked[:, :3], checked[:, 3]))


def toxicity_score(text: Column, model: Model) -> Column:
    """How likely a text is toxic, from 0 to 1; null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.letters, model.lexicon)
        for batch in texts:
            evidence = np.array([(*reader.evidence(t.as_py()), 1.0) for t in batch]).reshape(-1, 4)
            yield pa.array(probability(evidence @ model.weights))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity``.

    Empty texts are scored; rows that repeat or lack an id are scored like any
    other. A column that is already called ``toxicity`` is replaced.
    """
    return docs.withColumn("toxicity", toxicity_score(F.col(text_col), model))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled documents outside the held-out third."""
    return fit(docs, labelled_sample(docs, labels.where(remainder(F.col("doc_id"), 3) != 1), "toxic", FIT_ROWS))


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    model = fit_on_tables(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
