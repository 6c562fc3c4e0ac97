"""Column-level functions: text typing, listing rules, scores and HTML field extraction."""
