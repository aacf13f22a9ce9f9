"""Reports on box scores, shots and forecast errors, implemented as DataFrame transformations."""
