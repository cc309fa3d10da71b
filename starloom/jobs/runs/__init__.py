"""Run and monitor the registered loads."""
