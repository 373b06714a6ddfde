"""Readers and writers for incident exports, tables, responses and landed readings."""
