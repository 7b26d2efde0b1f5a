"""operators of spotflow."""
