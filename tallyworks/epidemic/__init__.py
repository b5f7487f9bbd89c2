"""Epidemic reporting: cases, deaths and vaccinations per location and day."""
