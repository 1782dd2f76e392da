"""Readers for delivered invoice-line batches and the reference tables."""
