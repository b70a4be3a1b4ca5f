"""End-to-end jobs that orchestrate pipeline steps and write their outputs."""
