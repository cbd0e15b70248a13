"""Bronze and Silver tables, addressed by location.

Bronze is read with its declared schema: Parquet partition discovery would
otherwise turn day keys into dates. Silver is written in replace mode; a write
may add columns, and columns the stored table has but the new rows lack are kept
as nulls (the stored columns come first, in their stored order). A type change of
a stored column is an error.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_engine.schemas import BRONZE_SCHEMA, SILVER_KEYS, SILVER_SCHEMA, with_added_fields
from sales_engine.session import filesystem, has_data_files, path_exists, touch


class TableNotFound(FileNotFoundError):
    """A table location that does not exist."""


def _missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def _empty(spark: SparkSession, path: str, err: AnalysisException) -> bool:
    """Whether a read failed only because the folder has no data file, as after writing no rows by day."""
    return err.getCondition() == "UNABLE_TO_INFER_SCHEMA" and not has_data_files(spark, path)


# Folder of a Bronze location with two empty files for each replacement of days: begun and done.
REPLACEMENTS = "_replacements"
# Folder of a Bronze location with an empty file for each text field stored beyond the declared ones.
ADDED_FIELDS = "_added_fields"
# Seconds that a reader waits for a replacement to end.
REPLACEMENT_WAIT = 600


@contextmanager
def replacing_days(spark: SparkSession, path: str) -> Iterator[None]:
    """Hold back readers of a Parquet Bronze while whole days are replaced.

    After a failure readers stay held back, as a day may be missing; the next replacement that
    succeeds lets them go on.
    """
    begun = [name for name in _replacements(spark, path) if name.endswith(".begun")]
    stamp = str(time.time_ns())
    touch(spark, f"{path.rstrip('/')}/{REPLACEMENTS}/{stamp}.begun")
    yield
    for name in {f"{stamp}.begun", *begun}:
        touch(spark, f"{path.rstrip('/')}/{REPLACEMENTS}/{name.removesuffix('.begun')}.done")


def _marks(spark: SparkSession, path: str, name: str) -> set[str]:
    """The files in the folder ``name`` of a table."""
    fs, table = filesystem(spark, path.rstrip("/"))
    # A table may also be a single file.
    if not fs.exists(table) or fs.isFile(table):
        return set()
    _, folder = filesystem(spark, f"{path.rstrip('/')}/{name}")
    return {status.getPath().getName() for status in fs.listStatus(folder)} if fs.exists(folder) else set()


def _replacements(spark: SparkSession, path: str) -> set[str]:
    return _marks(spark, path, REPLACEMENTS)


def add_fields(spark: SparkSession, path: str, names: Iterable[str]) -> None:
    """Note that a Parquet Bronze stores these text fields too. Files without them read as nulls."""
    for name in set(names) - _marks(spark, path, ADDED_FIELDS):
        touch(spark, f"{path.rstrip('/')}/{ADDED_FIELDS}/{name}")


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The whole current Bronze table: the 13 declared columns and types, then the fields added since
    (see ``add_fields``), which are null in rows stored before.

    Raises ``TableNotFound`` naming the location when it does not exist. While days are being
    replaced (see ``replacing_days``) it waits, and lists the files again if a replacement began.
    """
    if fmt == "delta":
        return _load_bronze(spark, path, fmt)
    end = time.monotonic() + REPLACEMENT_WAIT
    while True:
        seen = _replacements(spark, path)
        if all(name.endswith(".done") or f"{name.removesuffix('.begun')}.done" in seen for name in seen):
            df = _load_bronze(spark, path, fmt)
            if _replacements(spark, path) == seen:
                return df
        if time.monotonic() > end:
            raise TimeoutError(f"days of {path} are still being replaced: repeat the compaction or erasure if it failed")
        time.sleep(1)


def _load_bronze(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    schema = with_added_fields(BRONZE_SCHEMA, sorted(_marks(spark, path, ADDED_FIELDS)) if fmt != "delta" else ())
    try:
        reader = spark.read.format(fmt)
        if fmt != "delta":
            reader = reader.schema(schema)
        df = reader.load(path)
    except AnalysisException as err:
        if _missing(err):
            raise TableNotFound(f"Bronze table not found at {path}") from err
        raise
    except Exception as err:
        if "onflicting partition column names" not in str(err):
            raise
        # Days that ingestion has appended to also hold a folder for each micro-batch.
        days = f"{path.rstrip('/')}/jour=*"
        reader = reader.option("basePath", path)
        return reader.load(f"{days}/*.parquet").select(*schema.names).unionByName(reader.load(f"{days}/*=*").select(*schema.names))
    others = [name for name in df.columns if name not in schema.names] if fmt == "delta" else []
    return df.select(*schema.names, *others)


def rows_of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` whose ``jour`` is a ``day`` of ``days``; null is a day like any other.

    Days are few, as each has a folder, so they are sent to the rows. Spark would otherwise shuffle all
    rows first, by day, and one task could get most of them.
    """
    return rows.join(F.broadcast(days), F.col("jour").eqNullSafe(F.col("day")), "left_semi")


def load_text_day(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a table whose ``jour`` may be a partition column, keeping ``jour`` as text.

    Partition discovery would read day keys back as dates; the table is read again
    with the discovered schema, ``jour`` forced to STRING.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    df = reader.load(path)
    if fmt == "delta" or "jour" not in df.columns or df.schema["jour"].dataType == T.StringType():
        return df
    schema = T.StructType(
        [T.StructField(f.name, T.StringType(), True) if f.name == "jour" else f for f in df.schema.fields]
    )
    return spark.read.format(fmt).schema(schema).load(path)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The latest Silver at ``path`` with its stored columns; an empty Silver-shaped frame
    when the location does not exist or holds no data. Any other read failure raises."""
    try:
        df = load_text_day(spark, path, fmt)
    except AnalysisException as err:
        if _missing(err) or _empty(spark, path, err):
            return spark.createDataFrame([], SILVER_SCHEMA)
        raise
    keys = [k for k in SILVER_KEYS if k in df.columns]
    return df.select(*keys, *[c for c in df.columns if c not in keys])


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The schema of the table at ``path``, or None when there is none yet."""
    if not path_exists(spark, path):
        return None
    try:
        df = load_text_day(spark, path, fmt)
    except AnalysisException as err:
        if _missing(err) or err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    keys = [k for k in SILVER_KEYS if k in df.columns]
    return T.StructType([df.schema[c] for c in keys + [c for c in df.columns if c not in keys]])


def widen_to(rows: DataFrame, stored: T.StructType | None) -> DataFrame:
    """``rows`` arranged to the stored schema widened by the new columns.

    Stored columns come first in stored order (null where ``rows`` lacks them), then
    the new columns. A column whose type would change raises ``TypeError``.
    """
    if stored is None:
        return rows
    new_types = {f.name: f.dataType for f in rows.schema.fields}
    cols = []
    for f in stored.fields:
        if f.name in new_types:
            if new_types[f.name] != f.dataType:
                raise TypeError(
                    f"column {f.name} is stored as {f.dataType.simpleString()} "
                    f"but the new rows have {new_types[f.name].simpleString()}"
                )
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    stored_names = set(stored.names)
    cols += [F.col(c) for c in rows.columns if c not in stored_names]
    return rows.select(*cols)


def write_silver(spark: SparkSession, silver: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the Silver table at ``path`` with ``silver``, widening the stored schema.

    The new rows never read the location they replace: only its schema is looked
    up, before the write. Returns the arranged rows that were written.

    On Delta the replacement is one commit. Elsewhere the new table is written beside the old
    one and takes its place when it is complete, so a failed write leaves the old table. The
    replaced table stays beside it as ``<path>.replaced-<time>`` until its owner removes it.
    """
    arranged = widen_to(silver, stored_schema(spark, path, fmt))
    if fmt == "delta":
        arranged.write.format(fmt).mode("overwrite").option("mergeSchema", "true").save(path)
        return arranged
    place, stamp = path.rstrip("/"), time.time_ns()
    arranged.write.format(fmt).save(f"{place}.new-{stamp}")
    if path_exists(spark, place):
        _rename(spark, place, f"{place}.replaced-{stamp}")
    _rename(spark, f"{place}.new-{stamp}", place)
    return arranged


def replaced_tables(spark: SparkSession, path: str) -> list[str]:
    """Earlier versions of the table that ``write_silver`` left beside it."""
    fs, table = filesystem(spark, path.rstrip("/"))
    if not fs.exists(table.getParent()):
        return []
    found = (str(status.getPath().toString()) for status in fs.listStatus(table.getParent()))
    return sorted(name for name in found if name.rsplit("/", 1)[-1].startswith(f"{table.getName()}.replaced-"))


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = filesystem(spark, old)
    _, target = filesystem(spark, new)
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {old} to {new}")


def upsert_silver_days(spark: SparkSession, silver: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Merge a fresh rollup into a day-partitioned Silver: the days present in ``silver``
    (null day included) are replaced whole, every other day stays as it is.

    This is a dynamic partition overwrite: only the day partitions of the new rows are
    swapped. On Parquet each day is deleted and then moved into place, so a reader may
    briefly miss a day but never sees old and new rows of one day mixed; on Delta all
    days change in one commit. Repeating the merge gives the same table.
    """
    arranged = widen_to(silver, stored_schema(spark, path, fmt))
    cols = [c for c in arranged.columns if c != "jour"] + ["jour"]
    # Adaptive execution splits large days and joins small ones, so a day's files follow its size.
    writer = arranged.select(*cols).hint("rebalance", "jour").write.format(fmt)
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("jour")
        .save(path)
    )


def has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row: whether the Silver location exists and holds at least one row.

    A location that exists but cannot be read raises.
    """
    if not (has_data_files(spark, path) if fmt == "parquet" else path_exists(spark, path)):
        return spark.range(1).select(F.lit(False).alias("has_data"))
    silver = spark.read.format(fmt).load(path)
    return spark.range(1).select(silver.limit(1).exists().alias("has_data"))
