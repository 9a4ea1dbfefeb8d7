"""Structured Streaming jobs.

Each call processes the data that arrived since the last call with the same ``out_dir`` and returns
the stored result. No job sets a watermark, because late-arriving addresses must not be dropped.
"""
