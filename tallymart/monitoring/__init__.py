"""Monitoring reports for load runs, built from the run log and raw progress events."""
