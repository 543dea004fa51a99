"""DataFrame transformations that neither read from paths nor write output."""
