"""keygraph: directed-graph and keyed change-log analytics on Spark DataFrames.

The library is a set of functions from DataFrames to DataFrames:

* ``functions``  -- Column expressions: strict numeric coercion, key and path helpers.
* ``operators``  -- table operators: graph basics, keyed sequence scans, change logs,
  lock queues and task spans.
* ``plans``      -- iterative graph algorithms (message passing, cost roll-up, strongly
  connected components, cycle search, reachability) and end-to-end jobs over table folders.
* ``streaming``  -- Structured Streaming jobs over change logs.
* ``sources``    -- reading tables and writing versioned result tables.
"""

__all__ = ["functions", "operators", "plans", "streaming", "sources"]
