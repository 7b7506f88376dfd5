"""Price and session reports, implemented as DataFrame transformations."""
