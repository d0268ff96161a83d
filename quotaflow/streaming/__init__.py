"""Structured Streaming jobs over landed CRM pages."""
