"""Batch entry points that read inputs, apply operators and write their outputs."""
