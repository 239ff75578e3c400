"""Structured Streaming jobs that update warehouse tables as files land.

Every job checkpoints to the warehouse and writes idempotently, so it can be restarted at any point
without data loss or duplicates. No job uses a watermark: records arrive months late and must
still be counted, so state is retained indefinitely, on disk rather than on the heap.
"""
