"""Reading and writing topics and tables. Formats are parameters: Parquet and
JSON-lines folders are the defaults, and ``kafka`` / ``delta`` go through the same
functions when their connectors are on the classpath."""
