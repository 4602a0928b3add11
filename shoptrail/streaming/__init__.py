"""Structured Streaming jobs that incrementally update result tables.

Events can arrive months late and must not be dropped, so no job uses a watermark. State is stored on disk, in
RocksDB or Parquet tables, and results are corrected when late data arrives.
"""
