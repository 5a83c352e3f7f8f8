"""Readers and writers for input tables, the landing area, JSON documents and the warehouse."""
