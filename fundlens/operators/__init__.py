"""DataFrame-to-DataFrame operators: cleaning, split adjustment, metrics, reports, upserts."""
