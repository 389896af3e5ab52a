"""Scoring engine that applies declarative rules to any table with a nested schema."""
