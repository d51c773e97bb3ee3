"""Spark-native loading, validation and reporting for hiring data.

The package is organised by the kind of work each module does:

* ``functions``  column expressions (number and date coercion, CSV field
  splitting, blank-text tests) that stay inside Spark's code generator;
* ``sources``    readers and writers: headerless delimited history files,
  JSON insert requests, the append-only table layout and Avro snapshots;
* ``operators``  reusable DataFrame operators: request validation, gapless
  row numbering and data-quality checks;
* ``plans``      the end-to-end jobs: hiring reports, the historical load and
  validated inserts;
* ``streaming``  the same jobs run continuously with Structured Streaming;
* ``jobs``       one entry point per job, each taking a session and a folder
  of Parquet tables.
"""

__version__ = "0.1.0"
