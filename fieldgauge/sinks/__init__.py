"""Idempotent writers for the results store, audit lists and upsert tables."""
