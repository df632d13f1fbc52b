"""Structured Streaming and incremental jobs over the growing sheets.

Sheets grow by appended rows.  Each job reads the exports as a file stream,
keeps its progress and aggregation state in a checkpoint under the shared
checkpoint folder, and writes every micro-batch idempotently, so a stop and
restart neither loses nor double counts a row.
"""
