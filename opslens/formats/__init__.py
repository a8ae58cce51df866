"""Batch and streaming decoders that parse raw lines and message bodies into typed columns."""
