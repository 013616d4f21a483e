"""Language identification: word frequencies first, ever shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vesta.llm.shared import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``weights`` for each known word and n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  max_docs: int = 20_000, max_words: int = 15_000) -> LanguageModel:
    """Learn a model from rows with a text and a language.

    Fits on a hash sample of about ``max_docs`` rows at most, and keeps the
    ``max_words`` most frequent words of each language; the n-grams are those of
    the kept words.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    words = F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")
    counts = (bounded_sample(usable, id_col, max_docs).select(F.col(lang_col).alias("lang"), words)
              .where("word != ''").groupBy("lang", "word").count()
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
              .where(F.col("place") <= max_words).orderBy("place", "lang").collect())
    languages = sorted({r["lang"] for r in counts})
    column = {lang: i for i, lang in enumerate(languages)}
    seen = {"word": defaultdict(lambda: np.zeros(len(languages))), "gram": defaultdict(lambda: np.zeros(len(languages)))}
    for r in counts:
        seen["word"][r["word"]][column[r["lang"]]] += r["count"]
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams_of(r["word"], size):
                seen["gram"][gram][column[r["lang"]]] += r["count"]
    rows = []
    for kind in ("word", "gram"):
        table = np.array(list(seen[kind].values())).reshape(len(seen[kind]), len(languages)) + 0.5
        rows.append(np.log(table / table.sum(axis=0)))
    n_words = len(seen["word"])
    return LanguageModel(languages, {w: i for i, w in enumerate(seen["word"])},
                         {g: n_words + i for i, g in enumerate(seen["gram"])}, np.concatenate(rows).astype(np.float32))


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class WordScores(dict):
    """Maps a lower-case word to its row of scores; words not seen in training get a row when first met."""

    def __init__(self, model: LanguageModel, most: int = 200_000):
        super().__init__(model.words)
        self.model, self.most, self.used = model, most, len(model.weights)
        self.rows = np.concatenate([model.weights, np.zeros((most, len(model.languages)), np.float32)])

    def make_room(self, n_words: int) -> None:
        """Forget the words met so far unless ``n_words`` new ones still fit."""
        if self.used + n_words > len(self.rows):
            self.clear()
            self.update(self.model.words)
            self.used = len(self.model.weights)

    def __missing__(self, word: str) -> int:
        self[word] = row = self.used
        self.rows[row] = self.backed_off(word)
        self.used += 1
        return row

    def backed_off(self, word: str) -> np.ndarray | float:
        """Mean log frequency of the word's longest known n-grams; 0 if not even a letter is known."""
        for size in range(LONGEST_GRAM, 0, -1):
            if known := [self.model.grams[g] for g in grams_of(word, size) if g in self.model.grams]:
                return np.add.reduce(self.model.weights.take(known, axis=0)) / len(known)
        return 0.0


def best_language(text: str | None, scores: WordScores) -> tuple[str, float]:
    """The likeliest language of a text and its probability; ``und`` and 0 without letters or a model."""
    words = WORD.findall((text or "").lower())
    if not scores.model.languages or not any(c.isalpha() for w in words for c in w):
        return "und", 0.0
    total = np.zeros(len(scores.model.languages))
    for i in range(0, len(words), 10_000):
        part = words[i:i + 10_000]
        scores.make_room(len(part))
        total += scores.rows.take(list(map(scores.__getitem__, part)), axis=0).sum(axis=0, dtype=np.float64)
    # Words of a text are not independent: the evidence counts as that of the root of their number.
    odds = np.exp((total - total.max()) / np.sqrt(len(words)))
    return scores.model.languages[int(total.argmax())], float(odds.max() / odds.sum())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       names: tuple[str, str] = ("lang_pred", "lang_score")) -> DataFrame:
    """Add two columns called ``names``: the predicted language of every whole text and its score (0 to 1).

    Null texts and texts without a letter get ``und`` and 0. Ties go to the language
    first in the alphabet. Each row is judged by itself; other columns pass through,
    except earlier ones of the two names, which are replaced.
    """
    docs = docs.drop(*names)
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value)
        for batch in batches:
            found = [best_language(text.as_py(), scores) for text in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             names=[*batch.schema.names, *names])

    schema = StructType([*docs.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return docs.mapInArrow(run, schema)
