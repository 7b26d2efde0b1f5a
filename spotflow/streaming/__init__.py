"""streaming of spotflow."""
