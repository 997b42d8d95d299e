"""Models trained on billing history."""
