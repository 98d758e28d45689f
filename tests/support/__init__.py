"""Test data and simple, unoptimised reference implementations for verifying the library."""
