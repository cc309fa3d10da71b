"""Current-state, point-in-time and graph reports on the mart."""
