"""Readers, decoders and writers at the edges of the engine."""
