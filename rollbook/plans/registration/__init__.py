"""First-come, first-served allocation of seats and waitlist positions."""
