"""Scalar column functions shared by every layer: conversions, names, calendar, rounding."""
