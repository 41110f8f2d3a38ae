"""Batch jobs over the CDC topics of the customers, orders and products tables."""
