"""Traffic analysis of the request feed: delays, bursts, heavy hitters and bot detection."""
