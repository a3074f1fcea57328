"""Incremental jobs: file-stream ingestion, batch merges and streamed aggregates."""
