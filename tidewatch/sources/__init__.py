"""Readers, decoders and writers for the landed and stored tables."""
