"""Fitting, comparing, saving and applying the forecast models."""
