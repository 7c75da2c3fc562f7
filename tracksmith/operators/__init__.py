"""DataFrame-to-DataFrame operators: validation, trips, segments and reports."""
