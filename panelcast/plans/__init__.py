"""Composed jobs: each reads the input tables from a folder and returns one result DataFrame."""
