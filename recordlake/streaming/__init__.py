"""Structured Streaming jobs that update zones and tables as files and sale notices arrive.

Late notices are never dropped, so no job sets a watermark, and state is stored in RocksDB rather than
on the heap. Writes are idempotent: each micro-batch writes only to its own folders, so a batch that is
retried after a restart overwrites its own output without losing or duplicating data.
"""
