"""DataFrame operators: quality rules, joins, aggregates, rankings, incremental merges, layout and sketches."""
