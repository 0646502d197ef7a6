"""The nightly load: source to landing zone to warehouse to mart, recorded in a run log."""
