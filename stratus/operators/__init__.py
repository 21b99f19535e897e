"""Lazy ``DataFrame -> DataFrame`` building blocks for the analyses."""
