"""DataFrame transformations. Each processes all series and all requests at once."""
