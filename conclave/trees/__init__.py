"""Decision tree training, pruning and traversal, with the nodes stored in a table."""
