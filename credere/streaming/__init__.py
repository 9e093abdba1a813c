"""Stateless decision policies applied to a stream of records."""
