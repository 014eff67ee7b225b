"""Table operators: graph basics, keyed sequence scans, change logs, updates, locks and spans."""
