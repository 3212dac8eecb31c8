"""keyledger: batch and streaming analytics over keyed data, written as Spark DataFrame jobs.

The package turns raw inputs (text lines, JSON lines, delimited files, database and
warehouse tables) into typed rows and computes word counts, global and per-key top-N,
multi-column sorts, keyed and two-level aggregates, joins, cogroups and shop-visit metrics.

Layout:
    functions  column expressions (splitting, strict number parsing, JSON members)
    sources    readers and writers (tables, text parsing with quarantine, JSON, JDBC, warehouse)
    operators  reusable DataFrame transformations (aggregates, joins, ranking, user functions, sketches)
    plans      the end-to-end jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming versions of the jobs, with checkpointed state
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package that run on executors (pandas UDFs, grouped and
# per-partition functions) travel with the task by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
