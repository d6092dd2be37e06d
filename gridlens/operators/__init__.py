"""DataFrame transformations that process any number of series, vehicles or locations at once."""
