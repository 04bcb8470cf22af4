"""Long-running jobs: file ingestion pipes, change streams, scheduled merges and incremental summaries."""
