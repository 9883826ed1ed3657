"""Structured Streaming jobs that update tables incrementally.

Each job takes ``output_dir``, which holds its tables and checkpoints, and a trigger interval, ``every``.
Without ``every``, a job processes all available data and returns its table; the next call resumes
from the checkpoint. With an interval such as ``"1 minute"``, it keeps running.

No watermark drops late data, so rows are processed however late they arrive. State is stored in RocksDB.
Results do not depend on arrival order, batch boundaries or restarts.
"""
