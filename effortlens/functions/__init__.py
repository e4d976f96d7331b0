"""Column expressions shared by the jobs: instants, durations and text helpers."""
