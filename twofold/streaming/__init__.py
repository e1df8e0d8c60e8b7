"""Streaming jobs for ingestion, incremental profiling, scoring and model refresh.

Each job stores all its state under one directory and resumes from it on restart. Results do not
depend on arrival order or micro-batch boundaries. To guarantee this, no job sets a watermark:
records and duplicates may arrive months late and must still be handled.
"""
