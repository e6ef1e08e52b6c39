"""Structured Streaming loads of export files into the warehouse."""
