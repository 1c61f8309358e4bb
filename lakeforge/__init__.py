"""lakeforge: lakehouse ingestion jobs written on Spark's DataFrame, SQL and Structured Streaming APIs.

Relational sources are loaded into a versioned "bronze" lake table in full or by time window and merged by
key; monthly "silver" snapshots are cut from bronze and expired files are vacuumed; change-data-capture
topics are decoded, logged, compacted and audited; users are staged and merged into a warehouse table;
and repeatable synthetic tables and change batches are generated at any scale.

Modules:
  functions  column expressions (casts, epoch times, CDC envelope decoding, seeded letters, text rules)
  sources    JDBC, topic (Kafka or files with Kafka's columns) and versioned lake tables
  operators  DataFrame -> DataFrame building blocks (filters, merges, keyed selections, profiles)
  plans      end-to-end batch jobs, each a plain function a scheduler can call
  streaming  Structured Streaming jobs over change topics
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
