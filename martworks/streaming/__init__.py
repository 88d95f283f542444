"""Structured Streaming jobs that keep stored tables current as files land.

Each job takes the landing folders and one ``output`` folder for its tables and its checkpoint, and returns
the started query. Started again on the same ``output``, it resumes without losing or doubling rows.
"""
