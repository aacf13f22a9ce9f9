"""Point-in-time model features, built from data available before each game."""
