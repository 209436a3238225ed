"""DataFrame-to-DataFrame transformations that write only scratch data."""
