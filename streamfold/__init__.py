"""streamfold: keyed JSON message streams folded into history and current-state tables,
with Spark's DataFrame, Spark ML and Structured Streaming APIs.

- ``streamfold.functions``: column-level work (decode, parse against a named schema, flatten,
  stamp, the producer-frame check, review-time parsing, text normalisation).
- ``streamfold.operators``: newest row per key, skew-safe version numbering, upserts,
  frequent items, the rating model.
- ``streamfold.sources``: path-addressed tables and message topics (Kafka or a folder of
  archived topic records).
- ``streamfold.streaming``: running streams with a trigger, checkpoint and time limit, and
  the streaming jobs.
- ``streamfold.plans``: the end-to-end jobs and the queries over the review tables.
"""

__version__ = "0.1.0"
