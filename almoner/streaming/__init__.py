"""Structured Streaming jobs that apply the intake validation rules."""
