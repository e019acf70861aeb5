"""End-to-end batch jobs that read input tables and save their outputs."""
