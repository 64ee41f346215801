"""Column expressions shared by the batch, model and streaming jobs."""
