"""Approximate analytics and ML: sketches, an association rule preview and two small models."""
