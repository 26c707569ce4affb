"""DataFrame-to-DataFrame operators of the trip-emissions model."""
