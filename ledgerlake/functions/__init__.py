"""Column expressions shared by the reports: ranking, names, numbers and display text."""
