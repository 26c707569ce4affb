"""Readers of the landing area and writers of the job tables."""
