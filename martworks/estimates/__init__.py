"""Approximate aggregations (sketches) and statistical models for prices, fine payment and demand."""
