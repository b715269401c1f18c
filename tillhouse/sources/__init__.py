"""Readers for the landing zone and for existing bronze tables."""
