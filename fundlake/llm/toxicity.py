"""Toxicity scores from a weighted lexicon matched in folded text by Aho-Corasick."""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundlake.llm.common import table

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухікмтнвѕјԁɡαορνικτυ", "aeopcyxikmthbsjdgaopviktu", strict=True))
# Digits and signs written in place of letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
STEM_LENGTHS = range(4, 9)


class _Folds(dict):
    """Character table for str.translate, filled on demand: a base letter, or a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        base = unicodedata.normalize("NFKD", char).lower()
        folded = "".join(SUBSTITUTIONS.get(c) or HOMOGLYPHS.get(c, c) for c in base if not unicodedata.combining(c))
        self[code] = folded if folded.isalnum() else "" if unicodedata.category(char) in ("Mn", "Cf") else " "
        return self[code]


_FOLDS = _Folds()


def fold(text: str | None) -> str:
    """Lower-case words of plain letters between single spaces, with a space at either end.

    Accents go, look-alike letters and substituted digits become the letters they stand
    for, invisible characters vanish and all other signs part words.
    """
    return f" {' '.join((text or '').translate(_FOLDS).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon stems with weights, exception phrases, and the curve from evidence to a score."""

    lexicon: dict[str, float]
    exceptions: frozenset[str]
    curve: tuple[float, ...] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.lexicon.items():
            found.add_word(stem, (weight, len(stem)))
        for phrase in self.exceptions:
            found.add_word(phrase, (0.0, len(phrase)))
        found.make_automaton()
        return found

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for summed weights in texts of so many words."""
        return 1 / (1 + np.exp(-np.clip(_evidence(weight, words) @ np.array(self.curve), -30, 30)))


def _evidence(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Constant, total weight and weight per hundred words, the last two on a log scale."""
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / (words + 20))])


def hits(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, int, float]]:
    """(start, end, weight) of lexicon stems in a folded text that no exception phrase covers."""
    if not len(automaton):
        return []
    found = [(end - length + 1, end, weight) for end, (weight, length) in automaton.iter(folded)]
    excused = sorted((start, end) for start, end, weight in found if not weight)
    starts = [start for start, _ in excused]
    reach = [-1, *accumulate((end for _, end in excused), max)]  # how far the first phrases extend
    return [hit for hit in found if hit[2] and reach[bisect_right(starts, hit[0])] < hit[1]]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each word stem, summed over the task."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words = set(fold(text).split())
            counts[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | words)
    stems = list(counts[0].keys() | counts[1].keys())
    yield pa.record_batch([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)],
                          names=["stem", "clean", "toxic"])


def _lexicon(rows: Iterable, toxic: int, clean: int, size: int) -> dict[str, float]:
    """The strongest stems, none of which begins another; weights are log ratios of document frequency."""
    weights = {row.stem: math.log((row.toxic + 0.5) / (toxic + 1) * (clean + 1) / (row.clean + 0.5)) for row in rows}
    support = {row.stem: row.toxic for row in rows}
    kept: dict[str, float] = {}
    beginnings: set[str] = set()
    for stem in sorted(weights, key=lambda s: (-weights[s] * support[s], s)):
        own = {stem[:n] for n in range(1, len(stem) + 1)}
        if len(kept) < size and stem not in beginnings and not own & kept.keys():
            kept[stem] = weights[stem]
            beginnings |= own
    return {f" {stem}": weight for stem, weight in kept.items()}


def _contexts(model: ToxicityModel) -> Callable:
    """Per labelled document: words, summed weight, and each hit with its neighbouring words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            rows = []
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                folded = fold(text)
                found, phrases = hits(automaton, folded), set()
                for start, end, _ in found:
                    stop = folded.index(" ", end)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
                    phrases |= {folded[before:stop + 1]} if before >= 0 else set()
                    phrases |= {folded[start:after + 1]} if after >= 0 else set()
                rows.append((toxic, folded.count(" ") - 1, sum(w for *_, w in found), list(phrases)))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True) if rows else ((),) * 4, (pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.string())),
                strict=True)], names=["toxic", "words", "weight", "phrases"])
    return find


def _fit_curve(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray, steps: int = 25) -> tuple[float, ...]:
    """Logistic regression of the label on the evidence, by Newton's method with a small ridge."""
    x, curve = _evidence(weight, words), np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * curve
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(map(float, curve))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, lexicon_size: int = 3_000,
        min_docs: int = 3, evidence: float = 8.0) -> ToxicityModel:
    """Learn lexicon, exception phrases and curve from labelled documents.

    ``labels`` holds (doc_id, toxic 0 or 1).  Of either label, at most half of
    ``sample_rows`` are used, picked by a hash of the id; null labels are left out and
    copies of a text count once.
    Stems count as lexicon when at least 20 times as frequent in toxic documents, and when
    chance would do that in one of exp(``evidence``) stems only; a phrase around a stem is an exception when clean documents hold it more often.
    Without toxic labels the lexicon is empty and every score is low.
    """
    sample = (labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = sample.where("toxic = 1").limit(sample_rows // 2).unionByName(sample.where("toxic = 0").limit(sample_rows // 2))
    chosen = table(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
                   .dropDuplicates(["text", "toxic"]), "labelled")
    sizes = {row.toxic: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    held, innocent, rate = F.col("toxic"), F.col("clean"), toxic / max(toxic + clean, 1)
    surprise = held * F.log(held / ((held + innocent) * max(rate, 1e-9))) + F.when(
        innocent > 0, innocent * F.log(innocent / ((held + innocent) * max(1 - rate, 1e-9)))).otherwise(0.0)
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("clean") + 0.5)
    stems = (chosen.mapInArrow(_count_stems, "stem string, clean bigint, toxic bigint")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= min_docs) & (ratio >= 20) & (surprise >= evidence)).orderBy(F.desc(F.log(ratio) * F.col("toxic")), "stem")
             .limit(10 * lexicon_size).collect())
    model = ToxicityModel(_lexicon(stems, toxic, clean, lexicon_size), frozenset())
    seen = table(chosen.mapInArrow(_contexts(model), "toxic int, words bigint, weight double, phrases array<string>"),
                 "contexts")
    phrases = (seen.select("toxic", F.explode("phrases").alias("phrase")).groupBy("phrase")
               .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
               .where((F.col("clean") >= min_docs) & (F.col("clean") * (toxic + 1) > F.col("toxic") * (clean + 1)))
               .orderBy(F.desc("clean"), "phrase").limit(lexicon_size).collect())
    facts = seen.select("toxic", "words", "weight").toPandas()
    if not toxic or not clean:
        return model
    curve = _fit_curve(facts.weight.to_numpy(float), facts.words.to_numpy(float), facts.toxic.to_numpy(float))
    return ToxicityModel(model.lexicon, frozenset(row.phrase for row in phrases), curve)


def with_scores(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 for each whole text.

    Null texts count as empty, repeated rows score alike, an empty table stays empty, and time
    grows with a text's length.  A column already called ``column`` is replaced.
    """
    docs = docs.select([name for name in docs.columns if name != column])
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            weight, words = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column(place)):
                folded = fold(text.as_py())
                weight[i], words[i] = sum(w for *_, w in hits(automaton, folded)), folded.count(" ") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(weight, words))],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(column, DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, all columns as they are."""
    score = "toxicity_score"
    while score in docs.columns:
        score += "_"
    return with_scores(docs, model, score).where(F.col(score) < threshold).select(docs.columns)
