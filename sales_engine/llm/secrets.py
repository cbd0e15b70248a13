"""Credentials and other random strings in texts.

Three patterns find what is a secret by its form: assignments to names such as ``password``, access
keys, and long hexadecimal strings. Further secrets have no fixed form, but unlike words, paths or
counters they are random. Each long string of letters and digits is read in the encoding that its
characters suggest, and goes through a battery of tests for randomness: equal use of the alphabet
(chi-squared), runs in the upper and lower half of the alphabet, and correlation of neighbours.
Names and values around ``=`` are separate strings. So are the parts of a path, which as a whole fits
no encoding.

A string is dismissed when the tests reject that it is random. With many strings some random ones
would be rejected by chance, so the rejections are bounded by false-discovery control (Benjamini
and Hochberg), separately for each length class, as longer strings are easier to tell apart.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_engine.llm.storage import store

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: pattern, and the least characters of the match (of the value for assignments).
KINDS = {
    "assign": (ASSIGN, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
    # An equals sign pads the string before it only where nothing follows.
    "random": (r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+(?:=+(?![A-Za-z0-9+/_=-]))?", 20),
}
# Strings between the slashes of a longer one.
PATH_PART = r"(?<=/)(?=[A-Za-z0-9+_=-]{20})[A-Za-z0-9+_-]+(?:=+(?![A-Za-z0-9+/_=-]))?|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+_-]{20,}+(?=/)"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Form of the string without padding, alphabet in order of value. The first that fits counts.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", DIGITS + LOWER),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", DIGITS + UPPER),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    # A word and a slash at the start mean a path, as in com/hooks/.
    (r"^(?![0-9]*/*[A-Za-z][a-z]+/)(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
)
FALSE_REJECTIONS = 0.05
# Probabilities are compared in steps of a twentieth of a power of ten.
STEPS, SMALLEST = 20, 1e-12


def _matches(text: str, pattern: str, place: int) -> F.Column:
    """Matches of one kind, each with the number of characters since the one before."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.when(
        F.regexp(text, F.lit(pattern)),
        F.transform(found, lambda m, i: F.struct(F.lit(place).alias("kind"), i.alias("place"), m["gap"].alias("gap"), m["match"].alias("match"))),
    ).otherwise(F.array().cast("array<struct<kind: int, place: int, gap: int, match: string>>"))


def upper_tail(z: F.Column) -> F.Column:
    """Probability that a standard normal value exceeds z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _two_sided(z: F.Column) -> F.Column:
    return F.least(2 * upper_tail(F.abs(z)), F.lit(1.0))


def uniformity(string: str, alphabet: str) -> F.Column:
    """Chi-squared test that all characters of the alphabet are equally likely.

    The statistic is brought to a normal one by its cube root (Wilson and Hilferty).
    """
    n, k = F.length(string), F.length(alphabet)
    squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(F.length(string) - F.length(F.replace(F.col(string), c, F.lit(""))), F.lit(2)),
    )
    spread = 2 / (9 * (k - 1))
    return upper_tail((F.cbrt((k / n * squares - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread))


def runs(values: str, middle: F.Column) -> F.Column:
    """Wald-Wolfowitz test on the runs of values below and from the middle of the alphabet."""
    signs = F.array_join(F.transform(values, lambda v: F.when(v < middle, "0").otherwise("1")), "")
    n = F.size(values)
    low = F.length(F.replace(signs, F.lit("1"), F.lit("")))
    changes = (2 * n - F.length(F.replace(signs, F.lit("01"), F.lit(""))) - F.length(F.replace(signs, F.lit("10"), F.lit("")))) / 2
    mean = 2 * low * (n - low) / n + 1
    deviation = F.sqrt((mean - 1) * (mean - 2) / (n - 1))
    return F.when((low == 0) | (low == n), F.pow(F.lit(2.0), 1 - n)).otherwise(_two_sided((changes + 1 - mean) / deviation))


def serial_correlation(values: str) -> F.Column:
    """Test that neighbouring values are not correlated."""
    n = F.size(values)
    add = lambda total, x: total + x
    mean = F.aggregate(values, F.lit(0.0), add) / n
    squares = F.aggregate(values, F.lit(0.0), lambda t, x: t + x * x) - n * mean * mean
    after = F.slice(values, F.lit(2), n)
    products = F.aggregate(F.zip_with(values, after, lambda x, y: F.coalesce(x * y, F.lit(0))), F.lit(0.0), add)
    covered = 2 * n * mean - F.element_at(values, 1) - F.element_at(values, -1)
    covariance = products - mean * covered + (n - 1) * mean * mean
    return F.when(squares <= 0, 0.0).otherwise(_two_sided(covariance / squares * F.sqrt(n)))


def alphabet_of(string: F.Column) -> F.Column:
    """Alphabet of the first encoding that a string without padding fits, or null."""
    return F.coalesce(*(F.when(string.rlike(form), letters) for form, letters in ENCODINGS))


def looks_random(strings: DataFrame) -> DataFrame:
    """The rows of ``strings`` whose column ``match`` passes as random in its encoding.

    Strings that fit no encoding, such as plain words and numbers, don't pass.
    """
    body = F.rtrim("match", F.lit("="))
    coded = strings.withColumns({"body": body, "alphabet": alphabet_of(body)}).where("alphabet is not null and length(body) >= 2")
    coded = coded.withColumn("values", F.expr("transform(split(body, ''), c -> locate(c, alphabet) - 1)"))
    tests = (uniformity("body", "alphabet"), runs("values", F.length("alphabet") / 2), serial_correlation("values"))
    chance = F.greatest(F.least(3 * F.least(*tests), F.lit(1.0)), F.lit(SMALLEST))
    tested = store(
        coded.withColumns(
            {"step": F.ceil(F.log10(chance) * STEPS).cast("int"), "length_class": F.floor(F.log2(F.length("body"))).cast("int")}
        ).drop("body", "alphabet", "values"),
        "tested-strings",
    )
    # One row for each step and class, whatever the number of strings.
    steps = tested.groupBy("length_class", "step").count()
    own = Window.partitionBy("length_class")
    limit = F.pow(F.lit(10.0), F.col("step") / STEPS) * F.sum("count").over(own)
    rejected = (
        steps.withColumn("bounded", limit <= FALSE_REJECTIONS * F.sum("count").over(own.orderBy("step")))
        .groupBy(F.col("length_class").alias("class"))
        .agg(F.max(F.when(F.col("bounded"), F.col("step"))).alias("last"))
    )
    return (
        tested.join(rejected, tested["length_class"] == rejected["class"])
        .where("last is null or step > last")
        .select(*strings.columns)
    )


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row, with ``spans`` an array of ``(start, kind, end)``.

    ``kind`` is the place in ``KINDS``; positions count characters from 0, and the end is
    exclusive. Spans of the first three kinds may overlap each other. A random string inside
    one of them is not repeated. Null and empty texts have no spans. Repeated rows give repeated
    rows.
    """
    # Parts of paths are a kind of their own until they are tested.
    random, part = len(KINDS) - 1, len(KINDS)
    patterns = [*KINDS.values(), (PATH_PART, KINDS["random"][1])]
    found = F.concat(*(_matches("text", pattern, place) for place, (pattern, _) in enumerate(patterns)))
    rows = store(
        docs.select(docs[key].alias("doc_id"), docs[text].alias("text")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found")
        ),
        "secret-candidates",
    )
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    spans = (
        rows.select("row", F.inline("found"))
        .where("match is not null")
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int"))
        .withColumn("start", F.col("end") - F.length("match"))
    )
    value = F.when(F.col("kind") == 0, F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    least = F.element_at(F.array(*(F.lit(length) for _, length in patterns)), F.col("kind") + 1)
    spans = spans.where(F.length(value) >= least).select("row", "kind", "start", "end", "match")
    # Fixed forms cover the strings inside them, and a string that fits an encoding covers its parts.
    covers = (F.col("kind") < random) | ((F.col("kind") == random) & alphabet_of(F.rtrim("match", F.lit("="))).isNotNull())
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.when(covers, F.col("end"))).over(before)
    spans = store(spans.withColumn("covered", F.coalesce(covered, F.lit(0))), "secret-spans")
    fixed = spans.where(F.col("kind") < random)
    others = looks_random(spans.where((F.col("kind") >= random) & (F.col("end") > F.col("covered"))))
    others = others.withColumn("kind", F.least("kind", F.lit(random)))
    per_row = (
        fixed.unionByName(others)
        .groupBy(F.col("row").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return rows.join(per_row, rows["row"] == per_row["id"], "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def describe_spans(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
