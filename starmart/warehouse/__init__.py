"""DataFrame transformations that build the star schema: seven dimensions and three fact tables."""
