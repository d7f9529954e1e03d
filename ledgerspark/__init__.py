"""ledgerspark: commerce analytics as Spark DataFrame jobs.

Three families of jobs share this package:

* order analytics over ``purchases`` and ``order_details`` (running revenue,
  threshold crossings, reconciliation, returns, cohorts, scores);
* exchange rates: validate nested JSON rate responses, normalise them into a
  ``(base_code, date, rate, currency_code)`` time series, merge, average and
  derive daily series;
* delivery loads: validate paged JSON delivery reports, type their rows,
  load them into a warehouse table as all-or-nothing batches, and analyse the
  current version of every delivery.

Operators take and return DataFrames (``ledgerspark.operators``); jobs that
read tables by path live in ``ledgerspark.plans`` and ``ledgerspark.streaming``.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
