"""Incremental loads with Structured Streaming: each run processes what has arrived, then stops."""
