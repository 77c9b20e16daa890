"""Readers for landed topic records, text archives, consumer positions and live topics."""
