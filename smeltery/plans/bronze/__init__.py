"""Bronze layer: raw source rows, typed but not cleaned."""
