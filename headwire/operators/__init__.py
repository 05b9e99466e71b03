"""DataFrame transformations, from parsing service responses to building feed cards."""
