"""Featurization of a log: hits to counts, vocabulary, totals and host vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickstrata.operators import features as feat
from clickstrata.operators.hits import section_hits
from clickstrata.session import checkpointed


@dataclass
class Featurized:
    """What featurization derives from one log.

    ``counts`` (host, section, hits) is checkpointed because the vocabulary, the
    totals and the vectors all read it."""

    counts: DataFrame
    vocabulary: feat.Vocabulary

    @property
    def width(self) -> int:
        return self.vocabulary.size

    def totals(self) -> DataFrame:
        return feat.section_totals(self.counts)

    def points(self) -> DataFrame:
        """Sparse host vectors (host, idx, val)."""
        return feat.host_points(self.counts, self.vocabulary.frame, size=self.vocabulary.size)

    def vectors(self) -> DataFrame:
        """Dense host vectors (host, features)."""
        return feat.host_vectors(self.counts, self.vocabulary)


def featurize_hits(hits: DataFrame, vocabulary_limit: int | None = None) -> Featurized:
    """Counts and vocabulary of hits that already carry a section."""
    counts = checkpointed(feat.host_section_counts(hits))
    return Featurized(counts, feat.section_vocabulary(counts, vocabulary_limit))


def featurize(
    lines: DataFrame,
    rule: str = "default",
    on_malformed: str = "fail",
    vocabulary_limit: int | None = None,
) -> Featurized:
    """Parse a log and featurize its hits under a section rule."""
    return featurize_hits(section_hits(lines, rule, on_malformed), vocabulary_limit)
