"""Course capacity and demand analysis."""
