"""Domain model for the raw data: entries, fact rows, readings, stations and labels."""
