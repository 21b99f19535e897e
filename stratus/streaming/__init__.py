"""Structured Streaming jobs over the reading feeds.

Every job reads a feed as a file stream with a declared schema and records
its progress in a checkpoint folder, so a restart resumes where it stopped.

* Daily clear hours and the latest reading per city are streaming
  aggregations: Spark's state store keeps one row per (city, day) or per
  city, every batch emits the rows it changed (update mode), and those are
  upserted by key. Late clear rows go to a side table through the
  exactly-once Parquet file sink.
* Curated ingestion and country statistics reduce each micro-batch and
  write it to a folder named after its batch id, overwriting it, so a batch
  replayed after a failure replaces its own output. The tables are read by
  merging those outputs with order-independent rules (latest receipt wins;
  statistics over all landed rows), so results never depend on batch
  boundaries, arrival order or restart points, and late rows count whenever
  they come.
"""
