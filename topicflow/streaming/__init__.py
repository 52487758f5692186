"""Structured Streaming helpers: running queries to completion, idempotent
per-batch sinks, and reader patterns (fan-out, shared groups, hand-over)."""
