"""DataFrame operators: series windows, cycle detection, summaries and levels."""
