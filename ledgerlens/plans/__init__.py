"""Jobs that compose the operators over the stored tables."""
