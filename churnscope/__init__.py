"""churnscope: churn and downgrade analytics over a music service's activity log.

The library turns a raw page-visit log into clean events, user labels,
exploration reports, per-user features, training sets and model metrics.
Every step is a Spark DataFrame operator, so the event data stays
distributed from the first read to the last metric; only vocabularies,
model parameters and metrics ever reach the Spark driver.

Layout:

- ``sources``: declared schemas, table readers and the JSON line parser.
- ``functions``: column expressions (calendar, device, location, names).
- ``operators``: DataFrame -> DataFrame steps (cleaning, labels, reports,
  features, metrics, importance, splits).
- ``plans``: model fitting, tuning, evaluation and the end-to-end study.
- ``streaming``: Structured Streaming versions of ingest and live reports.
- ``jobs``: ready-to-run jobs of ``(spark, data_dir) -> DataFrame`` that read
  the named tables of a data folder and run one report or step.
"""

__version__ = "0.1.0"
