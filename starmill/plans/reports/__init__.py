"""Reports over the flight warehouse."""
