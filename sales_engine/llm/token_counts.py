"""Tokens per document under a unigram model, counted over a trie of pre-tokens.

The best segmentation of a pre-token into vocabulary pieces is found by dynamic programming from
left to right, and the best score at a position depends only on the letters before it. Pre-tokens
therefore go into a trie whose nodes keep these scores: a shared prefix is scored once, and the
node where a pre-token ends stores its number of tokens.
"""

from __future__ import annotations

import base64
import math
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies split text before looking for pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A task starts a new trie at this size, which bounds its memory. The counts don't depend on it.
MAX_NODES = 1_000_000
# Longer pre-tokens, in characters, are scored without the trie: they hardly ever share a prefix.
LONG_PRETOKEN = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: a piece of rank r has a probability in proportion to 1 / (r + 1)."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


class PretokenTrie:
    """Scores and token counts of all prefixes of the pre-tokens seen so far.

    ``scores`` holds all 256 single bytes, so every text can be segmented. Of segmentations with
    equal scores, the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[bytes, float], max_nodes: int = MAX_NODES):
        self.max_nodes = max_nodes
        # Scores of pieces, and minus infinity for what only begins a piece.
        self.pieces = {piece[:end]: -math.inf for piece in scores for end in range(1, len(piece))} | scores
        self.longest = max(map(len, scores))
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        # Per node: best score, its tokens, and where the pieces start that may still go on.
        self.best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())]
        self.counts: dict[str, int] = {}

    def count(self, pretoken: str) -> int:
        """Tokens of one pre-token."""
        known = self.counts.get(pretoken)
        if known is None:
            if len(pretoken) > LONG_PRETOKEN:
                return self._scan(pretoken.encode("utf-8", "replace"))
            if len(self.best) >= self.max_nodes:
                self.clear()
            known = self.counts[pretoken] = self._insert(pretoken.encode("utf-8", "replace"))
        return known

    def _insert(self, word: bytes) -> int:
        children, best, get = self.children, self.best, self.pieces.get
        node, path = 0, [best[0]]
        for end, byte in enumerate(word, 1):
            child = children.get(node << 8 | byte)
            if child is None:
                top, tokens, open_starts = -math.inf, 0, []
                for start in (*path[-1][2], end - 1):
                    score = get(word[start:end])
                    if score is not None:
                        open_starts.append(start)
                        before, n, _ = path[start]
                        if before + score > top or before + score == top and n + 1 < tokens:
                            top, tokens = before + score, n + 1
                child = len(best)
                best.append((top, tokens, tuple(open_starts)))
                children[node << 8 | byte] = child
            node = child
            path.append(best[node])
        return path[-1][1]


    def _scan(self, word: bytes) -> int:
        """The same for a pre-token of any length, with the scores of only the last few positions."""
        get, recent, open_starts = self.pieces.get, deque([(0.0, 0)], maxlen=self.longest), []
        for end in range(1, len(word) + 1):
            top, tokens, starts, open_starts = -math.inf, 0, (*open_starts, end - 1), []
            for start in starts:
                score = get(word[start:end])
                if score is not None:
                    open_starts.append(start)
                    before, n = recent[start - end]
                    if before + score > top or before + score == top and n + 1 < tokens:
                        top, tokens = before + score, n + 1
            recent.append((top, tokens))
        return recent[-1][1]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Documents with ``n_tokens`` (long); null and empty texts have none. Repeated rows are counted each.

    ``vocabulary`` is the path of a rank file on the driver. Its scores, a fixed few megabytes, go
    to the tasks with the function.
    """
    scores = zipf_scores(read_ranks(vocabulary))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie, split = PretokenTrie(scores), regex.compile(SPLIT_PATTERN)
        for texts in batches:
            yield pd.Series(
                [sum(trie.count(p) * n for p, n in Counter(split.findall(t)).items()) if t else 0 for t in texts],
                dtype="int64",
            )

    return docs.withColumn("n_tokens", n_tokens(docs[text]))
