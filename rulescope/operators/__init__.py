"""DataFrame transformations that build the stored tables, shared by batch and streaming jobs."""
