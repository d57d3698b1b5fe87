"""Structured Streaming jobs that incrementally update the study's tables as source rows arrive.

A job processes all new files in its source table and then stops. When restarted with the same
``output_dir``, it resumes from its checkpoint without losing or duplicating rows.
There are no watermarks, because revisions must be applied however late they arrive. State is
therefore kept off-heap in RocksDB, unless the session configures another state store provider.
"""
