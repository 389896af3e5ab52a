"""Structured Streaming jobs. Each resumes from its checkpoint and handles replayed batches idempotently."""
