"""Column expressions shared by the jobs: line validation, tags, counting."""
