"""Tests for the corpus operators. All texts and pages defined here, clean or corrupted, are synthetic."""
