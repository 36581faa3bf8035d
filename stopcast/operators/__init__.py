"""DataFrame -> DataFrame operators: cleaning, filters, snapping, arrivals, links,
history, features, quality profiles, diagnostics and the travel-time model."""
