"""Create a mart, populate its static dimensions and run its initial loads."""
