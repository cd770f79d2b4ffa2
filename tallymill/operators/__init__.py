"""DataFrame transformations for billing, shared by batch and streaming jobs."""
