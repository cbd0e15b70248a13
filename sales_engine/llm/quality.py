"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes that the document is good, votes that it is
bad, or abstains. No rule is trusted as such: expectation-maximisation estimates from the votes of
all documents how often each rule is right on good and on bad ones, and a document's votes then give the probability that
it is good.

The estimation needs only the number of documents for each combination of votes, of which there
are at most 3 to the number of rules, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_engine.llm.storage import store

WINDOW_WORDS = 8
ASCII_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    b"the of and to in is that for it with as on be at by this are from or an was "
    b"le la les de des du et un une que qui dans est pour sur pas au par ne se il elle "
    b"der die das und den dem von zu mit ist ein eine nicht auf sich im auch es "
    b"el los las del y en por con no su para al una como".split()
)
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_stop_words", "n_upper_words", "n_exclamations", "n_sentence_ends",
)
# Rule: (measure, per word; good up to or from, bad beyond). Between both bounds a rule abstains.
RULES = {
    "few_symbols": ("n_symbols / n_words", "<=", 0.02, 0.1),
    "stop_words": ("n_stop_words / n_words", ">=", 0.06, 0.02),
    "lower_case": ("n_upper_words / n_words", "<=", 0.1, 0.3),
    "calm": ("n_exclamations / n_words", "<=", 0.05, 0.2),
    "word_length": ("abs(word_chars / n_words - 6)", "<=", 2.5, 5.0),
    "sentences": ("n_sentence_ends / n_words", ">=", 0.02, 0.005),
    "no_repeats": ("n_repeat_words / n_words", "<=", 0.05, 0.2),
}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``window`` (a power of two) words found twice or more."""
    if len(words) <= window:
        return 0
    ids, distinct = pd.factorize(np.array(words, dtype=object))
    step, size = 1, len(distinct)
    while step < window:
        ids, distinct = pd.factorize(ids[:-step].astype(np.int64) * size + ids[step:])
        step, size = 2 * step, len(distinct)
        if size == len(ids):
            return 0
    repeated = np.flatnonzero(np.bincount(ids)[ids] > 1)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text. Words end at ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(STOP_WORDS.__contains__, words)),
        sum(map(bytes.isupper, words)),
        text.count("!"),
        sum(map(text.count, ".?")),
    )


def _measure_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(text) for text in texts], columns=MEASURES, dtype="int64")


def _vote(rule: tuple[str, str, float, float], measures: str) -> F.Column:
    """1 for good, -1 for bad, 0 for no opinion. Texts without words get no votes."""
    formula, good_side, good, bad = rule
    for name in MEASURES:
        formula = formula.replace(name, f"{measures}.{name}")
    value = F.expr(formula.replace(f"/ {measures}.n_words", f"/ greatest({measures}.n_words, 1)"))
    is_good, is_bad = (value <= good, value > bad) if good_side == "<=" else (value >= good, value < bad)
    return F.when(F.expr(f"{measures}.n_words = 0"), 0).when(is_good, 1).when(is_bad, -1).otherwise(0)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """How often each rule votes bad on good and on bad documents, and the share of good ones.

    ``votes`` has a row for each combination of votes, ``counts`` its number of documents. Both
    kinds of accuracy are estimated apart, since a rule that looks for one fault says little about
    documents without it. Two assumptions tell the classes apart: a rule votes bad on at most a
    fifth of the good documents, and on bad documents at least as often.
    """
    bad, cast = (votes < 0).astype(float), (votes != 0).astype(float)
    good = 1 - 0.9 * np.minimum(bad.sum(axis=1) / 2, 1)
    for _ in range(rounds):
        # Half a vote of each kind is added, which keeps the rates from 0 and 1.
        on_good = ((counts * good) @ bad + 0.5) / ((counts * good) @ cast + 1)
        on_bad = ((counts * (1 - good)) @ bad + 0.5) / ((counts * (1 - good)) @ cast + 1)
        on_good = np.minimum(on_good, 0.2)
        on_bad = np.maximum(on_bad, on_good)
        prior = float((counts @ good + 1) / (counts.sum() + 2))
        good = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + votes_to_odds(votes, on_good, on_bad))))
    return on_good, on_bad, prior


def votes_to_odds(votes: np.ndarray, on_good: np.ndarray, on_bad: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier the votes are for a good document than for a bad one."""
    return (votes > 0) @ np.log((1 - on_good) / (1 - on_bad)) + (votes < 0) @ np.log(on_good / on_bad)


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Documents with a struct ``quality``.

    It holds the ``MEASURES``, ``votes``, ``p_good``, ``base_failed`` (fewer than 20 words, or over
    30 % of the words in repeated windows) and ``kept``: not ``base_failed`` and ``p_good`` of at
    least ``threshold``. With ``keep_text`` false the result lacks the text. Null texts count as empty, and fail. Repeated rows get equal results.
    """
    votes = F.array(*(_vote(rule, "measures") for rule in RULES.values()))
    dropped = {"quality"} if keep_text else {"quality", text.lower()}
    others = F.struct(*(docs[c] for c in docs.columns if c.lower() not in dropped))
    measures = F.pandas_udf(_measure_batches, ", ".join(f"{name} long" for name in MEASURES))
    rows = docs.select(others.alias("row"), measures(docs[text]).alias("measures"))
    rows = store(rows.withColumn("votes", votes), "quality")
    patterns = rows.groupBy("votes").count().collect()
    on_good, on_bad, prior = estimate_accuracies(
        np.array([p.votes for p in patterns]).reshape(-1, len(RULES)), np.array([p["count"] for p in patterns], dtype=float)
    )
    odds = F.lit(float(np.log(prior / (1 - prior))))
    for place, (g, b) in enumerate(zip(on_good, on_bad, strict=True)):
        vote = F.col("votes")[place]
        odds = odds + F.when(vote > 0, float(np.log((1 - g) / (1 - b)))).when(vote < 0, float(np.log(g / b))).otherwise(0.0)
    p_good = 1 / (1 + F.exp(-odds))
    failed = F.expr("measures.n_words < 20 or 100 * measures.n_repeat_words > 30 * measures.n_words")
    return rows.select(
        "row.*",
        F.struct("measures.*", "votes", p_good.alias("p_good"), failed.alias("base_failed"), (~failed & (p_good >= threshold)).alias("kept")).alias("quality"),
    )
