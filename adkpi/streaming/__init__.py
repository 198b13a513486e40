"""Structured Streaming jobs that keep the ledger, cards and arrival counts
current while export files land."""
