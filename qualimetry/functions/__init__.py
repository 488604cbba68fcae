"""Column expressions shared by the jobs: text rules, number parsing, dates, measures."""
