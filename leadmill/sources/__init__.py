"""Readers for stored tables and raw intake (JSON payloads, CSV uploads, feeds)."""
