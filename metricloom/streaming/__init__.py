"""Structured Streaming jobs that incrementally update tables from incoming Parquet files.

Each job takes a session and ``data``, a folder whose ``feed_actions.parquet`` and ``message_actions.parquet``
subfolders receive new files (or a mapping from those names to folders). A call processes the available files and
returns the table; the next call with the same ``output`` resumes from the checkpoint. Set ``every`` to a trigger
interval, such as '15 minutes', to keep the job running.

Per-user state is kept in Spark's state store, so a batch reads and writes only the keys it contains. A watermark
evicts days and 15-minute buckets older than ``lateness``. Late rows are not dropped: every batch also appends its
changes to Parquet change logs, which are used to look up evicted state only when late rows arrive. Results are Parquet
tables partitioned by date. A batch overwrites only the affected partitions, and replaying a batch is idempotent.
"""
