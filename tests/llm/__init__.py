"""Tests for the corpus operators. All texts and vectors they generate are synthetic."""
