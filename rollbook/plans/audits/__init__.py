"""Data quality audits for enrollment and waitlist anomalies that violate no declared constraint."""
