"""DataFrame transformations, organized by domain, and their shared helpers."""
