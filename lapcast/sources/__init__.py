"""Input table readers and output stores."""
