"""End-to-end jobs: read the landed tables under a root folder, run an operator chain."""
