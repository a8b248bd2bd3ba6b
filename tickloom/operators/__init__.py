"""DataFrame transformations shared by the batch plans and the streaming jobs."""
