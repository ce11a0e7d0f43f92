"""Readers of the raw tables and writers of the tables jobs produce."""
