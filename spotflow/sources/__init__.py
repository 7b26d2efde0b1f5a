"""sources of spotflow."""
