"""Queries and jobs over a folder of feed tables, each with its reference SQL where one exists."""
