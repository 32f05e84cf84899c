"""DataFrame-to-DataFrame jobs. Every function is lazy and returns a DataFrame (or a tuple of them)."""
