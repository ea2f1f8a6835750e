"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and a directory, and returns a ``StreamJob``. Notices can
arrive years late and none may be dropped, so no job uses a watermark. State grows with the
number of distinct keys and should be kept in the RocksDB state store.
"""
