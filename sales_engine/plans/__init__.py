"""End-to-end jobs. ``pipelines`` holds the multi-step flows over table locations;
``jobs`` holds one function per report or check, each taking a Spark session and
the folder that holds the tables (``<name>.parquet``)."""
