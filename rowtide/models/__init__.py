"""Models trained on the change history."""
