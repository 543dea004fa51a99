"""Prepare training data, train models and compare them."""
