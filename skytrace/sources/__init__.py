"""Readers and decoders for landed data and stored layers, and the sinks that write them."""
