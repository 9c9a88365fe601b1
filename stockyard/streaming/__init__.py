"""Structured Streaming jobs over the change feed, parcel updates and the
request log."""
