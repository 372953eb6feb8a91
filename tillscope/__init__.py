"""tillscope: Spark jobs for retail sales questions and the telemetry of the assistant that answers them.

Three families of work live here:

* sales questions over a flat, append-only sales table (``tillscope.operators.sales``),
* evaluation of assistant traces: spans, judge verdicts, tool calls, energy and utilization
  (``tillscope.operators.traces``, ``tillscope.operators.telemetry``, ``tillscope.operators.inference``),
* load-test analytics: request logs, clock series, peak-load intervals and queueing bounds
  (``tillscope.operators.loadtest``, ``tillscope.operators.capacity``, ``tillscope.operators.timeseries``).

Operators take and return DataFrames. ``tillscope.plans`` wires them to tables stored as
``<tables_dir>/<name>.parquet``; ``tillscope.streaming`` runs the incremental variants.
"""

__version__ = "0.1.0"
