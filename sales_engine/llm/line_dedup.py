"""Lines repeated across documents, tracked in levelled sorted runs.

The index of line hashes consists of runs: tables bucketed and sorted by hash, with the number of
documents that hold a line and the largest id among them. Each new batch of documents is joined
with the runs. Lines that the runs already hold in enough documents, with a keeper that the batch
doesn't change, add nothing and are dropped by an anti-join; the rest becomes a run of its own. When
``FANOUT`` runs cover equally many batches, they are merged into one, so the index has few runs and
each entry is rewritten few times. Runs share their buckets, so neither joins nor merges shuffle
them. The index stays at its location, where later deliveries find it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_engine.llm.storage import store
from sales_engine.session import filesystem, new_work_dir, path_exists

FANOUT = 2
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: F.Column) -> F.Column:
    """A line without ASCII white space at its ends, with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(SPACE)), UPPER, LOWER)


@dataclass
class Run:
    """The lines of the batches from ``first`` until before ``end``."""

    first: int
    end: int
    entries: DataFrame


class LineRuns:
    """Index of ``(key, n_docs, keeper)``: the documents that hold a line, and the largest id.

    It lives in the folder ``path`` and goes on from what is there. Each run is a folder named by its
    batches and buckets. Merged runs stay beside the one that replaces them. A run that was not
    written to its end doesn't count. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int, fanout: int = FANOUT):
        self.spark, self.path, self.min_docs, self.fanout = spark, path.rstrip("/"), min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[Run] = []
        fs, folder = filesystem(spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        found = [(*map(int, name.split("-")[:3]), name) for name in names if path_exists(spark, f"{self.path}/{name}/_SUCCESS")]
        # The longest run from each batch on replaces those that it was merged from.
        for first, end, buckets, name in sorted(found, key=lambda run: (run[0], -run[1])):
            if first == self.batches:
                self.buckets = buckets
                self.runs.append(Run(first, end, self._table(name)))

    @property
    def batches(self) -> int:
        """The number of batches in the index."""
        return self.runs[-1].end if self.runs else 0

    def _table(self, name: str, entries: DataFrame | None = None) -> DataFrame:
        """The run in the folder ``name``, after writing ``entries`` to it if given.

        Spark knows buckets of tables only, so the folder is a table for a moment. Its files stay.
        """
        table, location = f"line_run_{uuid.uuid4().hex}", f"{self.path}/{name}".replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (key BIGINT, n_docs BIGINT, keeper BIGINT) USING parquet "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            if entries is not None:
                entries.select("key", "n_docs", "keeper").write.insertInto(table)
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _run(self, first: int, end: int, entries: DataFrame) -> Run:
        return Run(first, end, self._table(f"{first}-{end}-{self.buckets}-{uuid.uuid4().hex}", entries))

    def _merge(self, earlier: Run, later: Run) -> Run:
        """One run with the lines of both."""
        # A join, as Spark 4.1 adds up a union of bucketed tables wrongly: it may read them without their buckets.
        a, b = earlier.entries.alias("a"), later.entries.alias("b")
        both = a.join(b.hint("merge"), F.col("a.key") == F.col("b.key"), "full").select(
            F.coalesce("a.key", "b.key").alias("key"),
            (F.coalesce("a.n_docs", F.lit(0)) + F.coalesce("b.n_docs", F.lit(0))).alias("n_docs"),
            F.greatest("a.keeper", "b.keeper").alias("keeper"),
        )
        return self._run(earlier.first, later.end, both)

    def add(self, batch: DataFrame) -> None:
        """Add the lines ``(key, doc_id)`` of documents that no earlier batch holds."""
        new = batch.groupBy("key").agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        for run in self.runs:
            settled = run.entries.where(F.col("n_docs") >= self.min_docs).select(F.col("key").alias("known"), F.col("keeper").alias("kept"))
            new = new.join(settled.hint("merge"), (new["key"] == F.col("known")) & (new["keeper"] < F.col("kept")), "left_anti")
        self.runs.append(self._run(self.batches, self.batches + 1, new))
        while len({run.end - run.first for run in self.runs[-self.fanout :]}) == 1 and len(self.runs) >= self.fanout:
            self._merge_last(self.fanout)

    def _merge_last(self, n: int) -> None:
        for _ in range(n - 1):
            later, earlier = self.runs.pop(), self.runs.pop()
            self.runs.append(self._merge(earlier, later))

    def frequent(self) -> DataFrame:
        """``(key, keeper)`` of the lines held by at least ``min_docs`` documents."""
        if len(self.runs) > 1:
            self._merge_last(len(self.runs))
        return self.runs[0].entries.where(F.col("n_docs") >= self.min_docs).select("key", "keeper")


def _remaining_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, dropped in batches:
        yield pd.Series([text if places is None else without_lines(text, places) for text, places in zip(texts, dropped, strict=True)])


def without_lines(text: str, places: Iterable[int]) -> str:
    """The text without the lines at these places."""
    gone = set(places)
    return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    batches: int = 4,
    key: str = "doc_id",
    text: str = "text",
    index: str | None = None,
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: texts without lines that many documents repeat.

    A line whose key has at least ``min_chars`` characters and is found in at least ``min_docs``
    documents stays only in the document with the largest id. Null and empty texts are one empty
    line. Rows with equal ids count as one document and lose the same lines. Rows with a null id
    count as no document and lose nothing. Lines are compared by a 64-bit hash.

    ``index`` is a folder that remembers the lines. Documents of earlier deliveries with the same
    folder then count too, and this delivery's are added. A delivery holds new documents only.
    """
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    line = line_key(F.col("line"))
    lines = store(
        rows.where("doc_id is not null")
        .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .where(F.length(line) >= min_chars)
        .select("doc_id", "place", F.xxhash64(line).alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")),
        "lines",
    )
    runs = LineRuns(docs.sparkSession, index or new_work_dir(docs.sparkSession, "line-runs"), min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    dropped = (
        lines.join(store(runs.frequent(), "frequent-lines"), "key")
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set("place").alias("places"))
    )
    return rows.join(dropped, rows["doc_id"] == dropped["id"], "left").select(
        "doc_id",
        F.pandas_udf(_remaining_texts, "string")("text", "places").alias("text"),
        (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
