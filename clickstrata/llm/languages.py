"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines stand one against one, first between language families, then between the
languages of the chosen family, which resemble each other most.  They read the shares of hashed runs of one to
three bytes in the lower-cased text.

Defined cases: a text that is null or has no letter is ``und`` with score 0; languages without a known family
form a family of their own; a language learned alone is predicted with score 1; with nothing to learn from every
document is ``und``; ties go to the name that comes first; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.frames import fitted, fold_number, number_rows
from clickstrata.llm.text_arrays import Texts, character_grams, counted, gram_sums

#: Families of common languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ur"),
}
UNKNOWN = "und"
BITS = 15
GRAMS = (1, 2, 3)
#: Documents with a language that the machines learn from, at most.
SAMPLE_ROWS = 6_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and for each pair of families or languages a machine: a column of ``weights`` per
    run length, positive for the pair's first name."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def _winner(self, names: Sequence[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position in ``names`` that wins most duels for each text, and how surely."""
        wins = np.zeros((len(margins), len(names)))
        sure = np.ones((len(margins), len(names)))
        for i, j in combinations(range(len(names)), 2):
            margin = margins[:, self.pairs.index((names[i], names[j]))]
            chance = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
            wins[:, i] += (margin >= 0) + 1e-3 * chance
            wins[:, j] += (margin < 0) + 1e-3 * (1 - chance)
            sure[:, i] = np.minimum(sure[:, i], chance)
            sure[:, j] = np.minimum(sure[:, j], 1 - chance)
        best = wins.argmax(axis=1)
        return best, sure[np.arange(len(best)), best]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each lower-cased text and a score between 0 and 1; nulls are unknown."""
        if not self.families:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        texts = Texts.of(column)
        length = texts.ends - texts.starts
        margins = np.tile(self.offsets, (len(texts), 1))
        if self.pairs:
            for i, n in enumerate(GRAMS):
                margins += gram_sums(texts, n, BITS, self.weights[i]) / np.maximum(length - n + 1, 1)[:, None]
        families = sorted(self.families)
        family, score = self._winner(families, margins)
        names = np.empty(len(texts), object)
        for i, of_family in enumerate(families):
            rows = np.flatnonzero(family == i)
            best, sure = self._winner(self.families[of_family], margins[rows])
            names[rows] = np.array(self.families[of_family], object)[best]
            score[rows] *= sure
        missing = np.asarray(column.is_null())
        names[missing], score[missing] = UNKNOWN, 0.0
        return names.tolist(), score


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct run hashes of one text (numbered on across run lengths) and their weight in it."""
    texts = Texts.of(column)
    places, shares = [], []
    for i, n in enumerate(GRAMS):
        place, count = counted([found for found, _, _ in character_grams(texts, n, BITS)], BITS)
        places.append(place + (i << BITS))
        shares.append(count / max(1, count.sum()))
    return np.concatenate(places), np.concatenate(shares)


def _machine(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, passes: int, penalty: float):
    """A linear support vector machine by averaged subgradient steps on the hinge loss."""
    weights, total = np.zeros(len(GRAMS) << BITS), np.zeros(len(GRAMS) << BITS)
    offset = offsets = 0.0
    rng = np.random.default_rng(42)
    step = 0
    for _ in range(passes):
        shrink = 1.0
        for i in rng.permutation(len(rows)):
            place, share = rows[i]
            rate = 1 / (1 + penalty * step)
            shrink *= 1 - rate * penalty
            step += 1
            if signs[i] * (shrink * (weights[place] @ share) * SCALE + offset) < 1:
                weights[place] += rate * signs[i] * share * SCALE / shrink
                offset += 0.1 * rate * signs[i]
        weights *= shrink
        total += weights
        offsets += offset
    return total / passes * SCALE, offsets / passes


#: Shares are small numbers; this brings the rows to about unit length.
SCALE = 4.0


def fit_rows(
    rows: list[tuple[np.ndarray, np.ndarray]], languages: Sequence[str],
    families: Mapping[str, Sequence[str]] = FAMILIES, passes: int = 5, penalty: float = 1e-4,
) -> LanguageModel:
    """A model of each row's features (see ``text_features``) and its language."""
    family_of = {code: family for family, codes in families.items() for code in codes}
    members = defaultdict(list)
    for language in sorted(set(languages)):
        members[f"family {family_of.get(language, language)}"].append(language)
    family = np.array([f"family {family_of.get(language, language)}" for language in languages], object)
    language = np.array(languages, object)
    duels = [(family, pair) for pair in combinations(sorted(members), 2)]
    duels += [(language, pair) for names in members.values() for pair in combinations(names, 2)]
    weights = np.zeros((len(GRAMS), (1 << BITS) + 1, max(1, len(duels))))
    offsets = np.zeros(max(1, len(duels)))
    for i, (of, (a, b)) in enumerate(duels):
        own = np.flatnonzero((of == a) | (of == b))
        machine, offsets[i] = _machine([rows[j] for j in own], np.where(of[own] == a, 1, -1), passes, penalty)
        weights[:, :-1, i] = machine.reshape(len(GRAMS), -1)
    return LanguageModel(dict(members), [pair for _, pair in duels], weights, offsets)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(batch.column("text").slice(i, 1)) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"),
             pa.array([a.astype(np.int32).tobytes() for a, _ in rows], pa.binary()),
             pa.array([s.astype(np.float32).tobytes() for _, s in rows], pa.binary())],
            ["doc_id", "lang", "places", "shares"],
        )


def _readable(docs: DataFrame):
    """The lower-cased text, or null where it has no letter."""
    return F.when(docs["text"].rlike(r"\p{L}"), F.lower(docs["text"]))


def fit_languages(docs: DataFrame, folds: int = 5, held_out: int = 0, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of ``docs.lang``, learned from at most ``rows`` documents outside the held-out fold."""
    slim = docs.select("doc_id", "lang", _readable(docs).alias("text"))
    usable = slim.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    usable = usable.where(fold_number(F.col("doc_id"), folds) != held_out)
    chosen = usable.select("doc_id", F.xxhash64("doc_id").alias("order")).distinct().orderBy("order", "doc_id").limit(rows)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text")
    found = found.mapInArrow(_feature_rows, f"doc_id {kind}, lang string, places binary, shares binary")
    return fitted(found, ["places", "shares", "lang"], _fit_features)


def _fit_features(places: pa.ChunkedArray, shares: pa.ChunkedArray, languages: pa.ChunkedArray) -> LanguageModel:
    rows = list(zip(number_rows(places, np.int32), number_rows(shares, np.float32)))
    return fit_rows(rows, languages.to_pylist())


def _predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _readable(docs).alias("text")).mapInArrow(
        partial(_predict_batches, model=model), f"doc_id {kind}, lang_pred string, score double"
    )
