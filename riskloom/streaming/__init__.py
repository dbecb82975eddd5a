"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must not be dropped, so no stream uses a watermark. Each ``start_*_query`` function
starts a query on any stream; the matching ``stream_*`` job runs it over an input table until it has caught up.
"""
