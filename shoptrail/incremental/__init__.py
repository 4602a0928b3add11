"""Tables maintained by incremental batch loads. Every load is idempotent and resumable."""
