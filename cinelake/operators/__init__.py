"""DataFrame-to-DataFrame operators: filters, list handling, merges and comparisons."""
