"""Structured Streaming jobs. Each resumes from a checkpoint stored alongside its output.

Changes can arrive weeks late, duplicates can arrive at any time, and no change may be lost.
The jobs therefore set no watermark and keep their state on disk, in RocksDB or Parquet.
"""
