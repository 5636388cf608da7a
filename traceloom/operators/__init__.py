"""DataFrame transformations, each of which processes all event logs at once."""
