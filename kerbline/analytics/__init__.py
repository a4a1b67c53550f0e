"""Descriptive analyses of crashes by time, place, weather and cause."""
