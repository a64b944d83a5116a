"""DataFrame transformations and load steps that build the star schema from raw records."""
