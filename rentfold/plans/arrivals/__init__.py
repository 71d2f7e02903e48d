"""Validation of object store notifications against the object listing."""
