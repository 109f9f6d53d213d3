"""Structured Streaming jobs over the message log: running click totals kept in a keyed store,
per-batch click totals and all-time word counts, all restartable from their checkpoints."""
