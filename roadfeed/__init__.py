"""roadfeed: PySpark jobs for road-traffic feeds.

Raw feed snapshots and keyed topic messages become typed incident and jam
records; the records are kept both as full history and as latest state per
id, and exploration queries run over either. Every job is a DataFrame plan
that runs the same way in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
