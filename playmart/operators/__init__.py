"""Star-schema builders, reports, data-quality checks and listener analytics."""
