"""Incremental table updates from streams.

Late rows are always processed, so there are no watermarks. State that grows with the log is stored in
day-partitioned tables, and each batch reads only the days it affects. Spark's state store holds
only per-window aggregates.

Each writer builder returns a stream writer. Use `run_available_now` to process the available data, or set
a trigger and call `start` to run continuously. Either way, the query resumes from its checkpoint.
"""
