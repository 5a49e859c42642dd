"""Reusable DataFrame transformations, independent of any source or target table."""
