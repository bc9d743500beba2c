"""Jobs that chain the operators: stored tables, exports and report runs."""
