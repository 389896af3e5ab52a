"""Models fitted on scores and missing fields. Each first aggregates its input into distinct weighted examples."""
