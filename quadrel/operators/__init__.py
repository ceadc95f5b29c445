"""Schema-independent table operators built from DataFrame calls."""
