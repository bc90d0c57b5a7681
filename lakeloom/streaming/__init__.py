"""Streaming jobs that ingest new files from a watched folder and checkpoint their progress."""
