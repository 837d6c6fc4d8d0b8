"""Structured Streaming jobs.

Each job reads input tables as file streams, stores its checkpoint and tables in a workspace,
processes the available data and returns its result table. When restarted with the same
``output_dir``, it processes only new files. If ``spark.fleetwear.triggerInterval`` is set, it keeps
running instead.

The jobs use no watermarks or state store: late rows are always processed, and duplicates are
detected however long after the original they arrive. Previously seen ids are stored in Parquet,
partitioned by event week, and each micro-batch reads only the ids for its own event dates.
"""
