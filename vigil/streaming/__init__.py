"""Structured Streaming jobs: the delivery and closure streams kept applied
to stored alert and incident state, exactly once across restarts."""
