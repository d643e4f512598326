"""Analytics beyond the standard reports: sequences, estimates, entity resolution and models."""
