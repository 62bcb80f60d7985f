"""Course prerequisite graph analysis."""
