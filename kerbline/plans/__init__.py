"""Jobs that read stored layers, apply transformations and write the results."""
