"""Telemetry messages: subscribe, decode, land incrementally, and publish."""

__all__ = []
