"""offerlens: point-in-time offer analytics on Spark.

The library turns the raw event log of a marketing test (offers sent, viewed,
completed, and purchases) plus its offer catalogue and customer profiles into
cleaned tables, conversion labels, point-in-time account features, a modelling
dataset, a Spark ML conversion model and offline offer recommendations.

Sub-packages:

* ``sources``   -- reading raw tables with declared schemas, writing tables.
* ``functions`` -- column expressions (cleaning, calendar and channel features,
  exact percentiles).
* ``operators`` -- reusable DataFrame operators: the skew-safe point-in-time
  scan and the as-of join built on it.
* ``plans``     -- the jobs: ingest, labels, features, profiling, split,
  preparation, model, scoring, incremental loads.
* ``streaming`` -- Structured Streaming versions of the cleaning, labelling and
  running-total jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
