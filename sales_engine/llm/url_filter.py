"""Allow and block rules for page addresses.

Site rules name a host and the start of a path; they hold for the host and all its subdomains,
and the longest rule that fits decides. Pages without a site rule go to the pattern rules, which
may be many. Each pattern is filed under one word that every matching address must contain: the
one that is rarest in the addresses at hand. An address then looks up its own words and runs the
regular expressions of the few rules filed under them.

In a pattern, ``*`` stands for any characters and ``^`` for an end of the address or a character
other than a letter or digit. Letter case doesn't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[a-z0-9]+"
# Verdict and pattern. Exceptions (allow) prevail over blocks.
PATTERNS = (
    ("block", "^cheap-pills^"),
    ("block", "^spam-farm^"),
    ("block", "^free-bets^"),
    ("block", "^online-casino^"),
    ("block", "^poker^bonus^"),
    ("block", "^payday-loans^"),
    ("block", "^porn^"),
    ("block", "^xxx^"),
    ("block", "^warez^"),
    ("block", "^link-farm^"),
    ("block", "^adserver^"),
    ("block", "^doubleclick^"),
    ("allow", "^abuse-report^"),
)


def part_regex(part: str) -> str:
    """The regular expression of a stretch of a pattern without ``*``."""
    return "".join("(?:^|$|[^a-z0-9])" if c == "^" else re.escape(c) for c in part.lower())


@lru_cache(maxsize=10_000)
def compiled(pattern: str) -> tuple[re.Pattern, ...]:
    return tuple(re.compile(part_regex(part)) for part in pattern.split("*"))


def matches(pattern: str, url: str) -> bool:
    """Whether a lower-case address holds the parts of a pattern in this order.

    Taking each part where it comes first is enough, so the time grows with the address's length only.
    """
    end = 0
    for part in compiled(pattern):
        found = part.search(url, end)
        if found is None:
            return False
        end = found.end()
    return True


def whole_words(pattern: str) -> list[str]:
    """Words that an address must contain as a whole to match: those not open at either side."""
    found = re.finditer(WORD, pattern := pattern.lower())
    return [m[0] for m in found if m.start() > 0 and m.end() < len(pattern) and "*" not in (pattern[m.start() - 1], pattern[m.end()])]


class PatternIndex:
    """Pattern rules by their rarest word. Patterns without a whole word are tried on every address."""

    def __init__(self, patterns, counts: dict[str, int]):
        self.by_word: dict[str, list[tuple[str, str]]] = {}
        self.always: list[tuple[str, str]] = []
        for verdict, pattern in patterns:
            words = whole_words(pattern)
            filed = self.by_word.setdefault(min(words, key=lambda w: (counts.get(w, 0), w)), []) if words else self.always
            filed.append((verdict, pattern))

    def verdict(self, url: str) -> str:
        """``allow`` unless a block matches without an exception."""
        url = url.lower()
        rules = [*self.always, *(rule for word in set(re.findall(WORD, url)) for rule in self.by_word.get(word, ()))]
        verdicts = {verdict for verdict, pattern in rules if matches(pattern, url)}
        return "block" if verdicts == {"block"} else "allow"


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    host = rest[:end].encode("utf-8", "replace").lower().decode()
    return host, re.split(r"[?#]", rest[end:], maxsplit=1)[0]


class SiteRules:
    """Site rules ``(verdict, host, path)`` by host."""

    def __init__(self, rules):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for verdict, host, path in rules:
            self.by_host.setdefault(host, []).append((path, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, as text, and its verdict; of equally long ones the longer host's."""
        labels = host.split(".")
        names = (".".join(labels[i:]) for i in range(len(labels)))
        fits = [(len(name + start), len(name), name + start, verdict) for name in names for start, verdict in self.by_host.get(name, ()) if path.startswith(start)]
        return max(fits)[2:] if fits else (None, None)


def read_patterns(rules: DataFrame) -> list[tuple[str, str]]:
    """Pattern rules from a table with ``verdict`` and ``pattern``. Rules without either are left out."""
    return [tuple(row) for row in rules.select("verdict", "pattern").dropna().distinct().collect()]


def word_counts(urls: DataFrame, words: list[str], url: str = "url") -> dict[str, int]:
    """How many addresses contain each of the given words."""
    own = F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(WORD), F.lit(0)))
    asked = urls.sparkSession.createDataFrame([(word,) for word in words], "word string")
    counts = urls.select(F.explode(own).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.join(asked, "word").collect()}


def judge_urls(pages: DataFrame, site_rules, patterns=PATTERNS, url: str = "url") -> DataFrame:
    """Pages with ``host``, ``path``, ``rule`` (the site rule or null) and ``verdict``.

    Null addresses and those without ``://`` have an empty host and path, so only patterns apply.
    Addresses of any length are read in full, and repeated rows give repeated rows. All rules go to
    every task, so their number is bounded by a task's memory: 100,000 patterns take about 20 MB.
    """
    words = sorted({word for _, pattern in patterns for word in whole_words(pattern)})
    index = PatternIndex(patterns, word_counts(pages, words, url) if words else {})
    sites = SiteRules(site_rules)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for address in urls:
                host, path = split_url(address)
                rule, verdict = sites.find(host, path)
                rows.append((host, path, rule, verdict or index.verdict(address or "")))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    own = ("host", "path", "rule", "verdict")
    others = [pages[c] for c in pages.columns if c.lower() not in own]
    return pages.select(*others, judged(pages[url]).alias("_judged")).select(*(c for c in pages.columns if c.lower() not in own), "_judged.*")
