"""Structured Streaming jobs that update tables incrementally as records arrive.

Each job is a `StreamJob` that can run on any stream. The named query defined after each job
replays the loaded records through it and returns the resulting table.

Records can arrive hours or days after their start time, and none may be dropped. The jobs therefore
set no watermark, and store state in RocksDB or in their own tables rather than on the heap.
"""
