"""Load definitions and orchestration: specs, the registry that stores them, and the runs that apply them."""
