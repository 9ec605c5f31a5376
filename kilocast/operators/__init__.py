"""DataFrame-to-DataFrame transformations. Nothing in this package writes data or depends on storage paths."""
