"""DataFrame-to-DataFrame operators of the flight-risk domain."""
