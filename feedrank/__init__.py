"""feedrank: feed ranking from impression logs, as composable Spark DataFrame jobs.

The package turns a tracker log of post impressions into deduplicated tables, time-based
train/eval/test splits, trailing popularity and affinity features, candidate sets, a logistic
click model and ranking metrics.  Everything is expressed with the DataFrame API so Catalyst
plans it and the work scales out with the cluster.

Layout:
    feedrank.schema      column names, the tracker schema and the model feature order
    feedrank.sources     readers and writers for the log, raw tracker lines and models
    feedrank.functions   column-level expressions (dates, children ages, ratios)
    feedrank.operators   general operators: keep-first dedup, trailing counts, as-of join,
                         ranking, size-checked fan-out join
    feedrank.plans       the jobs: datasets, features, model, ranking metrics, profiles
    feedrank.streaming   Structured Streaming ingest and live aggregates
"""

__version__ = "0.1.0"
