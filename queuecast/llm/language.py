"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.frames import Arrays, add_columns, map_batches, slice_batches
from queuecast.llm.texts import sorted_unique

UNDETERMINED = "und"

_SPACE = 32
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """The top character n-grams (lengths 1 to 3) for each language, in descending order of frequency.

    Each n-gram is encoded by packing its code points into one integer. A space marks a word boundary.
    """

    ngrams: dict[str, list[int]]
    size: int

    @cached_property
    def languages(self) -> list[str]:
        return sorted(self.ngrams)

    @cached_property
    def _ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary and its per-language rank matrix. The last row is for out-of-vocabulary n-grams."""
        vocabulary = sorted_unique(
            np.concatenate([self.ngrams[language] for language in self.languages])
        )
        ranks = np.full(
            (len(vocabulary) + 1, len(self.languages)), 2 * self.size, dtype=np.int32
        )
        for column, language in enumerate(self.languages):
            ranks[np.searchsorted(vocabulary, self.ngrams[language]), column] = (
                np.arange(len(self.ngrams[language]))
            )
        return vocabulary, ranks

    def closest(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, ``1 - distance / max possible``."""
        ngrams, counts = np.unique(_extract_ngrams(text or ""), return_counts=True)
        if not len(ngrams) or not self.ngrams:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        vocabulary, ranks = self._ranks
        indices = np.searchsorted(vocabulary, profile).clip(max=len(vocabulary) - 1)
        indices[vocabulary[indices] != profile] = -1
        distances = (
            np.abs(ranks[indices] - np.arange(len(profile))[:, None])
            .clip(max=self.size)
            .sum(axis=0)
        )
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.size * len(profile)
        )


def learn_profiles(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    size: int = 1000,
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per language from the labelled texts.

    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. Only the profiles are
    collected to the driver. Duplicate rows are all counted, and ties are broken by the smaller n-gram.
    """
    labelled_docs = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    partial_counts = map_batches(
        labelled_docs.dropna(), _count_ngrams, "lang string, ngram long, count long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    totals = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    top_ngrams = totals.withColumn("rank", F.row_number().over(frequency_window)).where(
        F.col("rank") <= size
    )
    ngrams = defaultdict(list)
    for row in sorted(top_ngrams.collect(), key=lambda row: row.rank):
        ngrams[row.lang].append(row.ngram)
    return LanguageProfiles(dict(ngrams), size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, without a shuffle.

    Each row is classified independently from its full text, so empty input returns no rows. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if ``profiles`` is empty. Ties are broken by language name.
    New columns replace existing columns with the same name.

    Args:
        keep: Input columns to retain. Defaults to all columns.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def classify_batch(texts: pa.Array) -> Arrays:
        return [
            list(column)
            for column in zip(*map(broadcast_profiles.value.closest, texts.to_pylist()))
        ]

    return add_columns(
        docs, text_column, classify_batch, "lang_pred string, score double", keep
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in slice_batches(batches, "text"):
        for language in batch.column("lang").unique():
            texts = batch.column("text").filter(
                pc.equal(batch.column("lang"), language)
            )
            ngrams, counts = np.unique(
                _extract_ngrams(" ".join(texts.to_pylist())), return_counts=True
            )
            yield pa.repeat(language, len(ngrams)), ngrams, counts


def _extract_ngrams(text: str) -> np.ndarray:
    """Extract the lowercase n-grams within each word, treating non-letters as word separators."""
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32
    )
    is_letter = _letter_mask()[code_points]
    code_points = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    return np.concatenate(
        [
            code_points[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


@cache
def _letter_mask() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
