"""DataFrame-to-DataFrame operators: interval joins, lookups and reshaping."""
