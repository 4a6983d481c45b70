"""DataFrame-to-DataFrame transformations. None of them sends or publishes anything."""
