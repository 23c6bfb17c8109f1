"""quarry: batch and streaming analytics over web logs, a text corpus, an id feed and a
follower graph, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - readers and writers: raw text tables, access logs, the day-partitioned log table.
* ``functions`` - column expressions: tokenizers, IPv4 arithmetic, seeded hashes, formatting.
* ``operators`` - reusable DataFrame operators: enrichment joins, top-k, sampling, batching,
  sessionization, subnet matching, graph search and ranking, user-code hooks.
* ``plans``     - the end-to-end jobs; each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and running-count jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to Python workers by value, so executors need not have it
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
