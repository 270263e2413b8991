"""Rules that reject broken documents: word counts, repetition and divergence from a language.

A document's histogram of character classes and of common words is compared with those of
the languages in the same corpus.  Text that is mostly symbols, capitals or separators, or
that says one word over and over, lies far from every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.scratch import Scratch

#: Frequent words of the reference languages.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be by this from have not",
    "fr": "de la le et les des en un une du est que dans qui par pour au sur pas avec ne",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
}
#: Words below which a histogram is too noisy to reject a text.
MIN_WORDS = 50
#: Largest Jensen-Shannon distance (0 to 1) from the nearest language, for each histogram.
#: One link, number or key moves the characters of a short text further, by about 7 / words.
MAX_CHARACTER_DISTANCE = 0.15
SHORT_TEXT_ALLOWANCE = 7
MAX_WORD_DISTANCE = 0.42

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
#: Character classes by byte: small and capital letters, digits, white space, sentence marks,
#: separators, other ASCII signs, and letters outside ASCII.
_CLASS = bytes(
    7 if c > 127 else 0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57
    else 3 if c in _SPACE else 4 if c in b".,;:'\"?-()" else 5 if c in b"|<>/\\_=" else 6
    for c in range(256))
_CLASSES = 8
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_VOCABULARY = {w.encode(): k for k, w in enumerate(
    dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    ids: dict[tuple, int] = {}
    coded = np.array([ids.setdefault(w, len(ids)) for w in windows])
    again = np.bincount(coded)[coded] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five counts of ``COUNTS`` for a UTF-8 text; words are split at ASCII white space."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return (len(words), len(b"".join(words).decode()),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def histograms(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by character class, and words by common word (the last bin takes the others)."""
    text = text or b""
    classes = np.bincount(np.frombuffer(text.translate(_CLASS), np.uint8), minlength=_CLASSES)
    other = len(_VOCABULARY)
    known = [_VOCABULARY.get(w, other) for w in text.lower().translate(_LETTERS).split()]
    return classes, np.bincount(np.array(known, np.int64), minlength=other + 1)


def distances(histogram: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row from its nearest reference; 0 for an empty row."""
    total = histogram.sum(axis=1, keepdims=True)
    p = histogram / np.maximum(total, 1)
    nearest = np.ones(len(p))
    for reference in references:
        middle = (p + reference) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = (np.where(p > 0, p * np.log2(p / middle), 0)
                     + np.where(reference > 0, reference * np.log2(reference / middle), 0))
        nearest = np.minimum(nearest, np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0)))
    return np.where(total[:, 0] > 0, nearest, 0)


def _measured(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            classes, common = zip(*map(histograms, texts)) if texts else ((), ())
            yield pa.record_batch(
                [batch["doc_id"], batch["lang"], *(pa.array(c) for c in counts.T),
                 pa.array(list(classes), pa.list_(pa.int64())),
                 pa.array(list(common), pa.list_(pa.int64()))],
                names=["doc_id", "lang", *COUNTS, "classes", "common"])

    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"),
        F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang string, " + ", ".join(f"{c} bigint" for c in COUNTS)
        + ", classes array<bigint>, common array<bigint>")


def _references(measured: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Histograms of each reference language, over its documents that pass the counts.

    Character shares are medians, which broken documents hardly move; shares of single words
    are mostly zero in a document, so these are means.
    """
    share = [F.percentile_approx(F.col("classes")[k] / F.col("bytes"), 0.5, 1000)
             for k in range(_CLASSES)]
    share += [F.avg(F.col("common")[k] / F.col("n")) for k in range(len(_VOCABULARY) + 1)]
    fit = measured.where(F.col("lang").isin(*COMMON_WORDS) & ~F.col("base_failed")) \
        .withColumn("bytes", F.aggregate("classes", F.lit(0).cast("bigint"), lambda a, x: a + x)) \
        .withColumn("n", F.greatest(F.lit(1), F.aggregate(
            "common", F.lit(0).cast("bigint"), lambda a, x: a + x)))
    rows = fit.groupBy("lang").agg(*share).orderBy("lang").collect()  # one per language at most
    return [(np.array(r[1:1 + _CLASSES], float) / sum(r[1:1 + _CLASSES]),
             np.array(r[1 + _CLASSES:], float)) for r in rows]


def judge(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Counts and verdict for every row of ``documents (doc_id, text, lang)``.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (fewer than 50 words, or
    over half of them in repeated windows), the distances ``character_distance`` and
    ``word_distance`` from the nearest language of the corpus, and ``kept``.  A null or empty
    text has no words and fails.  A text below ``min_words``, or whose ``lang`` is set but
    none of the reference languages, is not judged by its distances; nor is any text when the
    corpus has no document to take a reference from.
    """
    scratch = Scratch(documents.sparkSession, "quality-rules")
    measured = scratch.save(_measured(documents).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "measured")
    references = _references(measured)
    characters = np.array([r[0] for r in references]).reshape(-1, _CLASSES)
    common = np.array([r[1] for r in references]).reshape(-1, len(_VOCABULARY) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def rows(name: str, size: int) -> np.ndarray:
                return batch[name].flatten().to_numpy().reshape(-1, size)

            far = [distances(rows("classes", _CLASSES), characters),
                   distances(rows("common", len(_VOCABULARY) + 1), common)]
            names = ["doc_id", "lang", *COUNTS, "base_failed"]
            yield pa.record_batch([*(batch[n] for n in names), *map(pa.array, far)],
                                  names=[*names, "character_distance", "word_distance"])

    far = measured.mapInArrow(
        run, "doc_id bigint, lang string, " + ", ".join(f"{c} bigint" for c in COUNTS)
        + ", base_failed boolean, character_distance double, word_distance double")
    judged = (F.lit(bool(references)) & (F.col("n_words") >= min_words)
              & (F.col("lang").isNull() | F.col("lang").isin(*COMMON_WORDS)))
    furthest = MAX_CHARACTER_DISTANCE + SHORT_TEXT_ALLOWANCE / F.greatest(F.lit(1), "n_words")
    diverges = ((F.col("character_distance") > furthest)
                | (F.col("word_distance") > MAX_WORD_DISTANCE))
    return far.withColumn("kept", ~F.col("base_failed") & ~(judged & diverges)).drop("lang")
