"""Structured Streaming ingestion of landed tables with checkpointed, exactly-once outputs."""
