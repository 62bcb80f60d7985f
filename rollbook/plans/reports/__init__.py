"""The five standard reports, the listings they are built from, and their export."""
