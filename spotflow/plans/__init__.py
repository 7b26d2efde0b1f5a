"""plans of spotflow."""
