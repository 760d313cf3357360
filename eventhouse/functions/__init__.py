"""Column expressions shared by the jobs: field rules, time parts, normalisers."""
