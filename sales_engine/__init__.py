"""Sales analytics on Spark.

Sale events travel as JSON messages on a topic, land unchanged in a day-partitioned
raw table (Bronze), are rolled up per customer and day (Silver) and reduced to
revenue KPIs, rankings and breakdowns (Gold). Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``functions``  column expressions (decoding, parsing, money, day keys, labels)
* ``operators``  DataFrame -> DataFrame transformations (enrichment, rollups, reports)
* ``sources``    reading and writing topics and tables
* ``streaming``  Structured Streaming jobs (ingestion, live rollups, alerts)
* ``plans``      end-to-end jobs over a folder of tables
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "schemas"]
