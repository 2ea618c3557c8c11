"""Ferryman: move tables between systems on Spark and prove they arrived intact.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame`` functions:

* ``ferryman.functions`` - column expressions: key parsing, text cleaning, recoding,
  ISO timestamp parsing, canonical text and the gestalt similarity score.
* ``ferryman.sources`` - scans and sinks: Parquet tables, header CSV exports, parallel
  SQL-table scans, report datasets.
* ``ferryman.operators`` - migration, rules, fuzzy comparison, record judging,
  reconciliation, profiling and quarantine operators.
* ``ferryman.streaming`` - Structured Streaming processing of order-event messages.
* ``ferryman.plans`` - end-to-end jobs over a folder of tables, one function per job,
  each taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

import sys

from pyspark import cloudpickle

# Python code that runs on executors (the similarity UDF, the judge client, stateful
# deduplication) is shipped with each task, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
