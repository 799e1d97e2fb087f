"""Crawling, extracting, cleaning, scoring and storing company news."""
