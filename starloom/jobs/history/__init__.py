"""Jobs that inspect, repair and rebuild target table history."""
