"""Reading inputs and publishing tables."""
