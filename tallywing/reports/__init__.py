"""Tabular reports: species shares, summaries, estimates and results of saved requests."""
