import math

from pyspark.sql import SparkSession

from sales_engine.schemas import RECORD_SCHEMA


def records_from_texts(spark: SparkSession, payloads, partition: int = 0, start_offset: int = 0):
    """Topic records carrying the given payloads (str, bytes or None), one per offset."""
    import datetime

    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((None, value, "test_topic", partition, start_offset + i, datetime.datetime(2026, 3, 2, 12, 0, i % 60), 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
