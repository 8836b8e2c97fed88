"""DataFrame-to-DataFrame operators: cleaning, filters, joins, statistics, smoothing, pricing, models."""
