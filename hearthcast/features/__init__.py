"""Feature encoding and scaling for home records."""
