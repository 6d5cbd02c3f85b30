"""Structured Streaming jobs.

Each job processes the available files in its input table, updates its output under ``out_dir`` and
returns the stored result. When restarted with the same ``out_dir``, after a normal exit or a
failure, it resumes from its checkpoint. ``files_per_batch`` limits the size of a micro-batch.
With ``poll_every``, the job runs indefinitely and polls for new files at that interval.
"""
