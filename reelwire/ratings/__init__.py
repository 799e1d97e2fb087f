"""Analyses of users, movies and ratings."""
