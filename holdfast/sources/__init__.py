"""Readers for input tables and writers for durable outputs."""
