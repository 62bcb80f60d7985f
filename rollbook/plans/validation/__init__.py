"""Find rows that violate schema constraints."""
