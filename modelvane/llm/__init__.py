"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents and the names of the columns it needs; `jobs` applies
each one to a directory of tables. Unless documented otherwise, every operator:

- processes full texts of any length and treats null text as empty;
- returns one output row per input row, including duplicate rows and rows with a null id;
- overwrites any input column that shares a name with an output column, with no other name collisions;
- returns an empty result for empty input;
- is deterministic regardless of partitioning and row order, so task retries are safe.
"""
