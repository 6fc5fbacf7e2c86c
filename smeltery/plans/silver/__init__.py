"""Silver layer: deduplicated, standardised and validated source rows."""
