"""Fixed-schema readers and writers of the raw inputs and of the count histories."""
