"""DataFrame-to-DataFrame transformations, independent of the storage layer."""
