"""functions of spotflow."""
