"""Readers of landed lines, decoded messages and written output lines."""
