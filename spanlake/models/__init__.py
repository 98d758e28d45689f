"""Lightweight models trained on traces and feedback."""
