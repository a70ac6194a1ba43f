"""Structured Streaming jobs that incrementally update output tables and resume after a restart."""
