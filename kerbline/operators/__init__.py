"""DataFrame transformations for the silver and gold layers, and building blocks for the analyses."""
