"""Analytics queries over the archive: data quality, exposure, fixes, history and search."""
