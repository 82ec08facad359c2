"""Structured Streaming jobs that keep pair tables, baskets and supports current as data arrives."""
