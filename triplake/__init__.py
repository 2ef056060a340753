"""triplake: trip-record refinement, queue ingestion and quality scoring on Spark.

The package turns raw monthly taxi-trip files into bronze, silver and gold
layers, moves the same records through a message queue into JSON Lines
bronze files, and scores landed data against volume, completeness, validity,
consistency and freshness rules. Every step is a DataFrame transformation
that Catalyst plans and Spark executes across the cluster.

Sub-packages:

- ``sources``: readers and writers for trip files, zone lookups, queue topics
  and bronze JSON Lines.
- ``functions``: Column expressions (trip measures, JSON kind tests, number
  and time formatting, distributed row ranking).
- ``operators``: DataFrame-to-DataFrame building blocks (silver, gold,
  profiles, quality rules, envelopes, merges).
- ``plans``: end-to-end batch and ingestion pipelines.
- ``streaming``: Structured Streaming consumers and bounded queue drains.
- ``jobs``: one function per published query, taking ``(spark, data_dir)``.
"""

__all__ = ["schemas", "session"]
