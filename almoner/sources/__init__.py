"""Readers for tables and uploads, and fault-tolerant output writers."""
