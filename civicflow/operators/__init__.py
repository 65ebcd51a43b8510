"""DataFrame -> DataFrame steps: filters, joins, aggregations and quality checks."""
