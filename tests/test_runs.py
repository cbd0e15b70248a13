"""Producer runs on made-up sales with known restarts."""

from datetime import datetime, timedelta

import pytest

from sales_engine.operators.runs import run_summary, with_run

SALES = "vente_id long, client_id long, sold_at timestamp_ntz"


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_runs_are_told_apart(spark, tasks):
    start, rows, expected = datetime(2026, 3, 1), [], []
    for run, numbers in enumerate([range(1, 400), [1], [1, 3, 4], range(2, 300, 2), [1, 2]], 1):
        times = [start + timedelta(seconds=10 * len(rows) + i) for i, _ in enumerate(numbers)]
        rows += [(n, 7, t) for n, t in zip(numbers, times, strict=True)]
        expected.append((run, times[0], times[-1], max(numbers), len(numbers), max(numbers) - len(numbers)))
    sent = spark.createDataFrame([*rows, *rows[::3], (5, 5, None)], SALES).repartition(5)
    settings = {"spark.sql.shuffle.partitions": tasks, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sales = with_run(sent)
        assert sorted(map(tuple, run_summary(sales).collect())) == expected
        assert sales.select("run", "vente_id").distinct().count() == sales.count() == len(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert with_run(sent.where("false")).collect() == []
