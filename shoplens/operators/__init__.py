"""DataFrame-to-DataFrame operators. Each is lazy; the caller chooses the action."""
