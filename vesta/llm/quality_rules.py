"""Quality rules: base counts of a text, and how far its make-up lies from that of known languages.

Each text gives two histograms: of its characters by class, and of common words,
which are those that most texts of a language share. Both are compared by
Jensen-Shannon distance with references that are measured over all texts of each
language. Texts too short for a steady histogram are
judged by the base rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.shared import written

# Classes of the bytes of UTF-8; a character outside ASCII counts once, by its first byte.
CLASSES = ["lower", "upper", "digit", "blank", "newline", "stop", "symbol", "other mark", "beyond ASCII", "control"]
SYMBOLS = "#*$%&|<>"


def byte_classes() -> np.ndarray:
    """The class number of each byte; bytes that continue a character get one past the last class."""
    table = np.full(256, CLASSES.index("other mark"))
    for b in range(256):
        c = chr(b)
        if b >= 128:
            table[b] = CLASSES.index("beyond ASCII") if b >= 192 else len(CLASSES)
        elif c in SYMBOLS:
            table[b] = CLASSES.index("symbol")
        elif c in " \t":
            table[b] = CLASSES.index("blank")
        elif c in ".,;:":
            table[b] = CLASSES.index("stop")
        elif c == "\n":
            table[b] = CLASSES.index("newline")
        elif b < 32 or b == 127:
            table[b] = CLASSES.index("control")
        elif c.isalnum():
            table[b] = CLASSES.index("digit" if c.isdigit() else "lower" if c.islower() else "upper")
    return table


BYTE_CLASSES = byte_classes()
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(ids: np.ndarray, size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    if len(ids) <= size:
        return 0
    windows = ids[:len(ids) - size + 1]
    for i in range(1, size):  # numbers for ever longer windows, so that equal numbers mean equal words
        pairs = windows * (int(ids.max()) + 1) + ids[i:len(ids) - size + 1 + i]
        windows = np.unique(pairs, return_inverse=True)[1]
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(ids) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def duplicate_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.split()] if b"\n" in data else []
    return len(lines) - len(set(lines))


def common_words(docs: DataFrame, per_language: int = 40, min_share: float = 0.1, text_col: str = "text",
                 lang_col: str = "lang") -> list[str]:
    """The ``per_language`` words found in most texts of each language, if in ``min_share`` of them or more.

    Counts every text once for each of its words, so long and repetitive texts weigh no more than others.
    """
    texts = docs.select(docs[lang_col].cast("string").alias("lang"), F.lower(docs[text_col]).alias("text")).dropna()
    counts = (texts.select("lang", F.explode(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("word"))
              .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= per_language)
    sizes = texts.groupBy("lang").agg(F.count("*").alias("texts"))
    return sorted(r.word for r in top.join(sizes, "lang").where(F.col("n") >= min_share * F.col("texts"))
                  .select("word").distinct().collect())


def written_forms(words: list[str]) -> dict[bytes, int]:
    """The number of each word by its spellings in lower case, with a capital, and in capitals."""
    return {form.encode(): i for i, word in enumerate(words) for form in (word.upper(), word.capitalize(), word)}


def measure(text: str | None, forms: dict[bytes, int]) -> dict:
    """Base counts and both histograms of one text; words are runs without ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    classes = np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1)
    uses = np.bincount(ids, minlength=1) if len(ids) else np.zeros(1, np.int64)
    common: dict[int, int] = {}
    for form in numbers.keys() & forms.keys():
        common[forms[form]] = common.get(forms[form], 0) + int(uses[numbers[form]])
    inside = sum(len(w) for w in words) - int((np.frombuffer(b"".join(words), np.uint8) & 0xC0 == 0x80).sum())
    return {"n_words": len(words), "word_chars": inside, "n_symbols": int(classes[CLASSES.index("symbol")]),
            "n_dup_lines": duplicate_lines(data), "n_repeat_words": repeated_words(ids),
            "classes": classes[:len(CLASSES)].tolist(), "common": list(common), "uses": list(common.values())}


def measure_texts(docs: DataFrame, words: list[str], id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Base counts and histograms of every whole text, with its id and language.

    ``classes`` counts characters by class; ``common`` has the numbers of those ``words`` that occur, ``uses`` how often.
    """
    longs = [(f.split()[0], pa.int64()) for f in MEASURES.split(", ")]
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *longs,
                        *((name, pa.list_(pa.int64())) for name in ("classes", "common", "uses"))])
    forms = written_forms(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, langs = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            yield pa.RecordBatch.from_pylist([{"doc_id": i, "lang": lang} | measure(text.as_py(), forms)
                                              for i, lang, text in zip(ids, langs, batch.column(1))], schema=schema)

    return docs.select(docs[id_col].cast("long"), docs[text_col], docs[lang_col].cast("string")).mapInArrow(
        run, f"doc_id long, lang string, {MEASURES}, classes array<long>, common array<long>, uses array<long>")


@dataclass
class References:
    """Shares of the character classes and of the common words in each language, one row for each of ``languages``."""

    languages: list[str]
    classes: np.ndarray
    common: np.ndarray

    def distances(self, row: np.ndarray, column: np.ndarray, counts: np.ndarray, n: int, shares: np.ndarray) -> np.ndarray:
        """Jensen-Shannon distance (root of the divergence in bits) of ``n`` histograms from the nearest row of ``shares``.

        The histograms' counts that aren't 0 are given with their row and column. An empty histogram is at distance 1.
        """
        totals = np.bincount(row, counts, n)
        nearest, p = np.ones(n), counts / totals[row]
        for share in shares[shares.sum(axis=1) > 0]:
            q = share[column]
            # Columns without a count add their share of the reference; all shares sum to 1.
            parts = p * np.log2(2 * p / (p + q)) + np.where(q > 0, q * np.log2(np.maximum(2 * q, 1e-300) / (p + q)), 0) - q
            distance = np.sqrt(np.clip((1 + np.bincount(row, parts, n)) / 2, 0, 1))
            nearest = np.minimum(nearest, np.where(totals > 0, distance, 1))
        return nearest


def measure_references(measured: DataFrame, n_words: int, min_texts: int) -> References:
    """References of the languages with ``min_texts`` texts or more that pass the base rules."""
    passing = measured.where("NOT base_failed AND lang IS NOT NULL")
    sums = [F.sum(F.col("classes")[i]).alias(f"k{i}") for i in range(len(CLASSES))]
    classes = {r[0]: r[2:] for r in passing.groupBy("lang").agg(F.count("*").alias("n"), *sums).where(F.col("n") >= min_texts).collect()}
    languages = sorted(classes)
    common = np.zeros((len(languages), n_words))
    uses = passing.select("lang", F.explode(F.arrays_zip("common", "uses")).alias("w")).groupBy("lang", "w.common")
    for lang, word, count in uses.agg(F.sum("w.uses")).collect():  # at most one row for each language and common word
        if lang in classes:
            common[languages.index(lang), word] = count
    shares = [table / np.maximum(table.sum(axis=1, keepdims=True), 1)
              for table in (np.array([classes[lang] for lang in languages], float).reshape(-1, len(CLASSES)), common)]
    return References(languages, *shares)


def apply_quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_pct: int = 20, min_chars: int = 400,
                        max_class_distance: float = 0.25, min_common_words: int = 100, max_common_distance: float = 0.6,
                        min_reference_texts: int = 20, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang") -> DataFrame:
    """Judge every whole text by the base rules and by its distance from the nearest language.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_pct``
    percent of them in repeated passages. References come from the texts that pass
    these rules, for each language with ``min_reference_texts`` of them. ``kept``
    is false for base failures, for texts of ``min_chars`` characters or more whose
    character classes are further than ``max_class_distance`` from every language,
    and for texts of ``min_common_words`` words or more whose common words are
    further than ``max_common_distance``.

    The base rules alone judge texts of a language without a reference, and all texts
    if there is none. Common words don't judge texts of languages that have none, such
    as those written without spaces. Null and empty texts fail the base rules; rows are
    judged one by one.
    """
    words = common_words(docs, text_col=text_col, lang_col=lang_col)
    measured = written(measure_texts(docs, words, id_col, text_col, lang_col).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))),
        "text-measures")
    references = measure_references(measured, len(words), min_reference_texts)
    with_words = {lang for lang, share in zip(references.languages, references.common) if share.any()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, n = pa.Table.from_batches([batch]), len(batch)
            classes = np.array(table["classes"].to_pylist(), float).reshape(n, -1)
            row, column = np.nonzero(classes)
            class_distance = references.distances(row, column, classes[row, column], n, references.classes)
            common, uses = table["common"].to_pylist(), table["uses"].to_pylist()
            row = np.repeat(np.arange(n), [len(c) for c in common])
            common_distance = references.distances(row, np.array([w for c in common for w in c], int),
                                                   np.array([u for c in uses for u in c], float), n, references.common)
            langs = table["lang"].to_pylist()
            judged = np.array([lang is None or lang in references.languages for lang in langs], bool) & bool(references.languages)
            by_words = np.array([lang is None or lang in with_words for lang in langs], bool) & bool(with_words)
            far = judged & (classes.sum(axis=1) >= min_chars) & (class_distance > max_class_distance)
            far |= by_words & (table["n_words"].to_numpy() >= min_common_words) & (common_distance > max_common_distance)
            failed = table["base_failed"].to_numpy().astype(bool)
            out = table.drop_columns(["lang", "classes", "common", "uses"])
            for name, values in (("kept", ~failed & ~far), ("class_distance", class_distance), ("common_distance", common_distance)):
                out = out.append_column(name, pa.array(values))
            yield from out.to_batches()

    return measured.mapInArrow(run, f"doc_id long, {MEASURES}, base_failed boolean, kept boolean, "
                                    "class_distance double, common_distance double")
