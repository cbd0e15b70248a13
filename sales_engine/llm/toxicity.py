"""Toxic text, learned from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so there are no negative examples. The unlabelled texts
are a mixture of both classes, of which a known share (the class prior) is toxic. The classifier
minimises the non-negative positive-unlabelled risk (Kiryo et al., 2017): the risk on the negative
class is that of the unlabelled texts less the toxic share's, and is kept from falling below zero.

Training runs in numpy on a bounded sample of labelled rows. Scoring runs over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that training reads at most, of each kind. Scoring has no such limit.
MAX_EXAMPLES = 10_000
STEM_BYTES, STEM_SALT = 4, 1
# ASCII characters other than letters end a word.
TO_SPACES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def word_hashes(text: str | None) -> set[int]:
    """Hashes of the distinct lower-case words and of their first bytes, which inflected forms share."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(TO_SPACES).split())
    return set(map(crc32, words)) | {crc32(stem, STEM_SALT) for stem in {word[:STEM_BYTES] for word in words}}


def _hash_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([sorted(word_hashes(text)) for text in texts], dtype=object)


@dataclass
class ToxicityModel:
    """Logistic regression on the presence of words and stems."""

    weights: dict[int, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        get = self.weights.get
        odds = self.bias + sum(get(word, 0.0) for word in word_hashes(text))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def select_words(toxic: list, unlabelled: list, least_z: float = 4.0, least_texts: int = 3) -> np.ndarray:
    """All words whose share of texts differs clearly between toxic and unlabelled texts, in ascending order."""
    words, at = np.unique(np.concatenate([*toxic, *unlabelled, np.empty(0, np.int64)]), return_inverse=True)
    split = sum(map(len, toxic))
    in_toxic = np.bincount(at[:split], minlength=len(words))
    in_other = np.bincount(at[split:], minlength=len(words))
    n, m = max(1, len(toxic)), max(1, len(unlabelled))
    share = (in_toxic + in_other + 1) / (n + m + 2)
    z = np.abs(in_toxic / n - in_other / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    return words[(z >= least_z) & (in_toxic + in_other >= least_texts)]


class Presence:
    """A sparse matrix with a row per text and a column per word: 1 where the text has the word.

    A last column is all ones. Memory grows with the ones, not with texts times words.
    """

    def __init__(self, texts: list, words: np.ndarray):
        self.shape = len(texts), len(words) + 1
        found = [np.flatnonzero(np.isin(words, text, assume_unique=True)) for text in texts]
        self.rows = np.repeat(np.arange(len(texts)), [len(columns) for columns in found])
        self.columns = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum of its words' weights."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0]) + weights[-1]

    def column_means(self, values: np.ndarray) -> np.ndarray:
        """For each word, the sum of its texts' values over the number of all texts."""
        sums = np.bincount(self.columns, values[self.rows], self.shape[1])
        sums[-1] = values.sum()
        return sums / self.shape[0]


def fit(toxic: list, unlabelled: list, prior: float, steps: int = 800, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk for texts given as arrays of word hashes.

    ``prior`` is the toxic share of the unlabelled texts. Without toxic examples every text scores
    below one half.
    """
    prior = float(np.clip(prior, 0.001, 0.999))
    if not toxic or not unlabelled:
        return ToxicityModel({}, float(min(-0.01, np.log(prior / (1 - prior)))))
    words = select_words(toxic, unlabelled)
    p, u = Presence(toxic, words), Presence(unlabelled, words)
    theta = np.zeros(p.shape[1])
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        at_p, at_u = 1 / (1 + np.exp(-p.row_sums(theta))), 1 / (1 + np.exp(-u.row_sums(theta)))
        negative_risk = -np.log(1 - at_u + 1e-12).mean() + prior * np.log(1 - at_p + 1e-12).mean()
        negative = u.column_means(at_u) - prior * p.column_means(at_p)
        positive = -prior * p.column_means(1 - at_p)
        # Below zero the model has overfitted the unlabelled texts: step back.
        slope = (positive + negative if negative_risk >= 0 else -negative) + decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({int(word): float(w) for word, w in zip(words, theta, strict=False)}, float(theta[-1]))


def _examples(rows: DataFrame) -> list:
    """Distinct texts of a bounded table of texts, as arrays of word hashes."""
    texts = [np.array(row[0], dtype=np.int64) for row in rows.select(F.pandas_udf(_hash_batches, "array<long>")("text")).toLocalIterator()]
    return list({text.tobytes(): text for text in texts}.values())


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn from the rows of ``labels`` that may be used for training.

    Toxic examples are rows labelled 1. The unlabelled texts are a sample of all rows of
    ``labels`` whose label is hidden from the classifier. Both are chosen by a hash of the id, at
    most ``max_examples`` each. The prior is the share of 1 among all given labels.
    """
    known = labels.where(labels[key].isNotNull()).select(labels[key].alias("id"), labels[toxic].alias("toxic"))
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]

    def sample(rows: DataFrame, salt: int) -> list:
        chosen = rows.select("id").orderBy(F.xxhash64("id", F.lit(salt)), "id").limit(max_examples)
        return _examples(docs.join(chosen, docs[key] == chosen["id"], "left_semi").select(docs[text].alias("text")))

    return fit(sample(known.where("toxic = 1"), 1), sample(known, 2), prior if prior is not None else 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Documents with ``toxicity``, 0 to 1. Null and empty texts get the score of a text without words."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity(docs[text]))
