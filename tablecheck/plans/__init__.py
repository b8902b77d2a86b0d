"""Plan and execute check runs: bind configured checks to tables, compute metrics and record results."""
