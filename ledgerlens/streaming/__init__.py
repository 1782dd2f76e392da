"""Arrival-order processing of delivered batches: Structured Streaming jobs and
an explicit batch-by-batch fold with durable partials."""
