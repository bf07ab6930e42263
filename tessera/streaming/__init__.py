"""Structured Streaming jobs: exports read as streams, kept in tables that
survive a stop and restart through checkpointed progress."""
