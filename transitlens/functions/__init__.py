"""Column-level helpers: every function here returns a ``Column``."""
