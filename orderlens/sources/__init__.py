"""Typed table sources and idempotent sinks."""
