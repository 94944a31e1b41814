"""DataFrame-to-DataFrame operators: scans, folds, aggregates, routing, joins, layout."""
