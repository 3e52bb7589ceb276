"""DataFrame-to-DataFrame operators. Only the table writers have side effects."""
