"""Query plans over the layers: previews, listings, reports, comparisons, views, refresh."""
