"""End-to-end jobs: each reads a data folder, runs operators and writes its outputs."""
