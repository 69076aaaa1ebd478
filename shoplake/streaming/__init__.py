"""Structured Streaming jobs that keep stored tables and reports current as
exports land."""
