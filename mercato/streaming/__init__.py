"""Checkpointed streaming queries over landing files and the two-query application."""
