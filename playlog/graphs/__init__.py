"""Iterative graph algorithms over artists and tracks."""
