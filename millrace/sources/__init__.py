"""Readers and decoders. Transport and decoding are separate, so each decoder works with both
batch and streaming DataFrames."""
