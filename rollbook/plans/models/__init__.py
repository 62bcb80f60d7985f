"""Predictive models trained on historical semester data."""
