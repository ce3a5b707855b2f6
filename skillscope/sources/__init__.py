"""Readers of the raw inputs and their explicit schemas."""
