"""Lazy DataFrame operators. None of them collects, caches or changes session settings."""
