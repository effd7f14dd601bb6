"""Shared test helpers: row builders, result comparison and unoptimized reference parsers."""
