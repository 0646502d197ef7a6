"""Tests for the corpus operators. All texts, turns and personal data are synthetic."""
