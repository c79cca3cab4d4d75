"""Model preparation, selection, training, search and bundles on MLlib."""
