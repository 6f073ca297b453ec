"""DataFrame -> DataFrame steps of the star load."""
