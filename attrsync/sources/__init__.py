"""Reads, writes and the outbound CRM transport."""
