"""Models trained on historical outcomes and used to score later events."""
