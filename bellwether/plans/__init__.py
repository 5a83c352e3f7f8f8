"""The layered models from the fact table to the dashboard: definitions, build, tests and refresh."""
