"""DataFrame operators of the agency's data work, grouped by domain area."""
