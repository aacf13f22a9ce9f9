"""Readers for raw tables and API responses, and writers for tables and documents."""
