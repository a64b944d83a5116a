"""Analytics over the star schema and the raw log, implemented as DataFrame transformations."""
