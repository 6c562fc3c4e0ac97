"""DataFrame-to-DataFrame operators: medians, joins, rankings, cleaning, page extraction, change detection and upserts."""
